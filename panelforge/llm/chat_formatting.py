"""Conversation records of different layouts in one training format.

A record's nested field names are hashed; the fingerprint selects a declarative
mapping to turns of (role, text).  A template then marks the turns, escapes its
control strings inside texts reversibly, and tells which parts are trained on.
Everything runs on built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Options that let the JSON reader take strings of any length.
LONG_STRINGS = {"maxStringLen": str(2**31 - 1)}
#: Characters of a record from which its strings are shortened before its fields are listed.
LONG_RECORD = 10_000_000
#: Names that layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """A list of messages under ``path`` with a role and a text field, or, without a
    path, one field per turn: ``fields`` maps them to roles in order.  Fields in
    ``optional`` may be missing."""

    fields: tuple[tuple[str, str], ...]
    path: str = ""
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[str]:
        """The field names of records with this layout, as ``field_names`` gives them."""
        names = [f for f, _ in self.fields]
        found = []
        for n in range(len(self.optional) + 1):
            for missing in combinations(self.optional, n):
                own = f"OBJECT<{', '.join(sorted(set(names) - set(missing)))}>"
                found.append(f"OBJECT<{self.path}: ARRAY<{own}>>" if self.path else own)
        return found + [f"OBJECT<{self.path}: ARRAY<VOID>>"] * bool(self.path)

    def turns(self, record: Column) -> Column:
        if self.path:
            role, text = (f for f, _ in self.fields)
            read = F.from_json(record, f"`{self.path}` array<struct<`{role}`: string, `{text}`: string>>", LONG_STRINGS)
            return F.transform(read[self.path], lambda r: _turn(r[role], r[text]))
        read = F.from_json(record, ", ".join(f"`{field}` string" for field, _ in self.fields), LONG_STRINGS)
        given = [F.struct(F.lit(role).alias("role"), read[field].alias("text")) for field, role in self.fields]
        kept = F.filter(F.array(*given), lambda t: t["text"].isNotNull() | ~t["role"].isin("system", "input"))
        joined = F.aggregate(kept, F.array().cast("array<struct<role: string, text: string>>"), lambda done, t: F.when(
            t["role"] == "input", F.concat(F.slice(done, 1, F.size(done) - 1), F.array(_turn(F.lit("user"), F.concat(F.element_at(done, -1)["text"], F.lit("\n\n"), t["text"])))))
            .otherwise(F.concat(done, F.array(_turn(t["role"], t["text"])))))
        return joined


def _turn(role: Column, text: Column) -> Column:
    named = F.coalesce(role, F.lit(""))
    for own, canonical in ROLES.items():
        named = F.when(role == own, canonical).otherwise(named)
    return F.struct(named.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


LAYOUTS = (
    Layout((("role", "user"), ("content", "text")), "messages", ("content",)),
    Layout((("from", "user"), ("value", "text")), "conversations", ("value",)),
    Layout((("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=("system",)),
    Layout((("system", "system"), ("instruction", "user"), ("input", "input"), ("output", "assistant")), optional=("system", "input")),
)


def field_names(record: Column) -> Column:
    """The nested field names of a JSON string, in order and without types; null if it is
    not JSON.  Texts do not matter here, and those of long records are cut short."""
    part = r"(?:[^\"\\]|\\u.{4}|\\.)"
    brief = F.regexp_replace(record, rf'("{part}{{0,99}}+){part}*+"', '$1"')
    parsed = F.try_parse_json(F.when(F.length(record) > LONG_RECORD, brief).otherwise(record))
    return F.regexp_replace(F.schema_of_variant(parsed), r": (?!ARRAY<|OBJECT<)[A-Z]+(?:\([0-9,]+\))?", "")


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns ``array<struct<role, text>>`` of a JSON string; null if it is not JSON or
    no layout has its fields."""
    mark = F.xxhash64(field_names(record))
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in layouts:
        turns = F.when(mark.isin([F.xxhash64(F.lit(s)) for s in layout.shapes()]), layout.turns(record)).otherwise(turns)
    return turns


def escaped(text: Column) -> Column:
    """A backslash after each ``<``, ``[`` and backslash: no control string is left,
    neither of this template nor such as ``</s>`` or ``[INST]``."""
    return F.regexp_replace(text, r"([\\<\[])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def segments(turns: Column) -> Column:
    """``array<struct<text, trained>>`` whose texts in a row are the formatted
    conversation; trained are exactly the texts of the assistant."""
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        part(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)), F.lit(False)),
        part(escaped(t["text"]), t["role"] == "assistant"), part(F.lit(END), F.lit(False)))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    rows = F.split(formatted, re.escape(TURN))
    halves = F.transform(F.slice(rows, 2, F.size(rows)), lambda r: F.split(r, re.escape(TEXT)))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(F.substring_index(h[1], END, 1)).alias("text")))


def formatted_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``formatted`` (string) and ``segments`` in place of the JSON
    column; both are null where the layout is unknown, and empty without turns."""
    own = [F.col(c) for c in records.columns if c != record]
    parts = records.select(*own, segments(canonical_turns(F.col(record))).alias("segments"))
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return parts.withColumn("formatted", text)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Checksums of turns and trained text, read back from ``formatted_chats``' output
    with a ``conv_id``; they show whether two exports hold the same conversations."""
    back = chats.withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
