"""Replacement of personal data by keyed surrogates.

Finds e-mail addresses, phone, card and identity numbers, IP addresses, secret
tokens and names of people, and gives each distinct entity one surrogate of the same
kind and form everywhere: numbers keep their punctuation, card numbers their
checksum's validity, names their script and gender, upper case stays upper case.
Surrogates are drawn from a keyed hash and checked against each other and against
every entity of the corpus, so two entities never become one and none becomes a real
one.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import read_table, stored

#: Forms of address by gender.
TITLES = {
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа|Κυρία",
    "m": "Mr|Herr|Monsieur|Señor|Sr|Signor|Господин|Κύριος",
    "x": "Dr|Prof|Доктор",
}
#: Given names that mark a person without a title, by gender.
GIVEN = {
    "f": "Anna|Maria|Emma|Julia|Laura|Sarah|Sophie|Claire|Elena|Carmen|Lucía|Mary|Jane|Emily|Katharina|Анна|Мария|Елена|Ольга|Ирина|Μαρία|Ελένη",
    "m": "John|James|Michael|Thomas|Peter|David|Robert|Hans|Klaus|Pierre|Jean|Carlos|José|Juan|Miguel|Иван|Алексей|Дмитрий|Сергей|Γιώργος|Νίκος",
}
_NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_ANY_TITLE = "|".join(TITLES.values())
#: One pattern per kind; they apply where a word begins.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)",
    "secret": r"(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])",
    "key": r"(?:A(?:KIA|SIA)[0-9A-Z]{16}|AIza[\w-]{35}|gh[pousr]_\w{36,}+|xox[abprs]-[\w-]{10,}+|sk-[\w-]{20,}+|glpat-[\w-]{20,}+)(?!\w)",
    "card": r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{2,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?!\d)",
    "identity": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "person": rf"(?:(?:{_ANY_TITLE})\.? (?:{_NAME} )?|(?:{'|'.join(GIVEN.values())}) ){_NAME}(?!\p{{L}})",
}
#: A name without title or known given name is found after words that announce one.
_CUE = r"(?<=[,:smtel]\s)(?<=(?:name is|[Nn]ame:|[Rr]egards,|[Ss]incerely,|heiße|m'appelle|llamo|[Cc]ontact)\s)"
ENTITY = r"(?<![\p{L}\p{N}._%+-])(?:" + "|".join(KINDS.values()) + rf"|{_CUE}{_NAME} {_NAME}(?!\p{{L}}))"
#: Sixteen syllables per script, one for each hexadecimal digit, and endings of given names by gender.
SYLLABLES = {
    "latin": ("ba be di do fa ge la le ma mi na no ra ri sa ve", {"f": "na", "m": "ron", "x": "lin"}),
    "cyrillic": ("ба бе ди до фа ге ла ле ма ми на но ра ри са ве", {"f": "на", "m": "рон", "x": "лин"}),
    "greek": ("βα βε δι δο φα γε λα λε μα μι να νο ρα ρι σα βε", {"f": "να", "m": "ρος", "x": "λις"}),
}


def _kind(mention: Column) -> Column:
    kind = F.lit("person")
    for name in reversed([k for k in KINDS if k != "person"]):
        kind = F.when(mention.rlike(f"^(?:{KINDS[name]})$"), name).otherwise(kind)
    return kind


def _gender(mention: Column) -> Column:
    gender = F.lit("x")
    for name in ("m", "f"):
        gender = F.when(mention.rlike(f"^(?:{TITLES[name]}|(?:(?:{_ANY_TITLE})\\.? )?(?:{GIVEN[name]}))[. ]"), name).otherwise(gender)
    return gender


def _names(mention: Column) -> Column:
    """The names in a person's mention, without title."""
    return F.split(F.regexp_replace(mention, rf"^(?:{_ANY_TITLE})\.? ", ""), " ")


def entity_ids(mention: Column) -> Column:
    """``kind:value`` of what a mention names; a person has one for each name, so that
    a surname alone refers to the same surrogate as the full name.  A phone number is the
    same with and without the country code 1."""
    digits = F.regexp_replace(mention, r"\D", "")
    names = F.transform(_names(mention), lambda n, i: F.concat(
        F.when(i == F.size(_names(mention)) - 1, "surname:").otherwise(F.concat(F.lit("given-"), _gender(mention), F.lit(":"))), F.lower(n)))
    kind = _kind(mention)
    digits = F.when(kind == "phone", F.regexp_replace(digits, r"^1(\d{10})$", "$1")).otherwise(digits)
    value = F.when(kind.isin("email", "secret", "ip"), F.lower(mention)).when(kind == "key", mention).otherwise(digits)
    return F.when(kind == "person", names).otherwise(F.array(F.concat(kind, F.lit(":"), value)))


def _drawn(text: Column, stream: Column) -> Column:
    """Letters and digits of ``text`` replaced by those of a hexadecimal stream."""
    letter = F.translate(stream, "0123456789abcdef", "bcdfghklmnprstvw")
    digit = F.translate(stream, "abcdef", "159370")
    pick = lambda source, i: F.substr(source, i % 128 + 1, F.lit(1))
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike(r"\d"), pick(digit, i)).when(c.rlike(r"\p{Lu}"), F.upper(pick(letter, i))).when(c.rlike(r"\p{L}"), pick(letter, i)).otherwise(c)), "")


def _surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The ``attempt``-th candidate for an entity.  Later ones of free form are longer,
    so there is always room."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt))), 512)
    more = F.substr(F.translate(stream, "abcdef", "159370"), F.lit(100), F.lit(attempt))
    email = F.concat(_drawn(F.regexp_replace(value, "@.*", ""), stream), more, F.lit("@example."), F.element_at(F.array(*map(F.lit, ("com", "net", "org"))), (F.length(value) % 3 + 1).cast("int")))
    octet = lambda k: (F.conv(F.substr(stream, F.lit(4 * k + 1), F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string")
    number = _drawn(value, stream)
    front = F.substr(number, F.lit(1), F.length(number) - 1)
    same = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(front, d.cast("string"))), lambda n: F.call_function("luhn_check", n) == F.call_function("luhn_check", value))
    card = F.element_at(same, (F.conv(F.substr(stream, F.lit(60), F.lit(4)), 16, 10).cast("int") % F.size(same) + 1).cast("int"))
    prefix = F.regexp_extract(value, r"^(?:A[KS]IA|AIza|gh\w_|xox\w-|sk-|glpat-)", 0)
    secret_key = F.concat(prefix, _drawn(F.substr(value, F.length(prefix) + 1), stream))
    secret = F.substr(F.repeat(stream, (F.length(value) / 128 + 1).cast("int")), F.lit(1), F.length(value))
    name = F.lit(None).cast("string")
    for script, (syllables, endings) in SYLLABLES.items():
        parts = F.array(*map(F.lit, syllables.split()))
        stem = F.array_join(F.transform(F.split(F.substr(stream, F.lit(1), F.lit(2 + attempt)), ""), lambda h: F.element_at(parts, F.conv(h, 16, 10).cast("int") + 1)), "")
        ending = F.coalesce(*(F.when(kind == f"given-{g}", e) for g, e in endings.items()), F.when(value.rlike("(?:а|α)$"), F.lit("ва" if script == "cyrillic" else "ρα")).otherwise(""))
        name = F.when(value.rlike(rf"^\p{{Is{script.capitalize()}}}"), F.concat(stem, ending)).otherwise(name)
    return (F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", *map(octet, range(4)))).when(kind == "secret", secret)
            .when(kind == "card", card).when(kind.isin("phone", "identity"), number).when(kind == "key", secret_key).otherwise(F.coalesce(name, _drawn(value, stream))))


def same_people(entities: DataFrame) -> DataFrame:
    """``(entity, known_as)`` for the distinct ``entities(entity)``: a given name of unknown
    gender, as after Dr, is that of the woman or man of this name, if there is one."""
    rows = entities.distinct()
    known = rows.filter(F.col("entity").rlike("^given-[fm]:")).groupBy(F.substring("entity", 9, 1 << 30).alias("_name")).agg(F.min("entity").alias("known_as"))
    name = F.when(F.col("entity").startswith("given-x:"), F.substring("entity", 9, 1 << 30))
    return rows.withColumn("_name", name).join(known, "_name", "left").select("entity", F.coalesce("known_as", "entity").alias("known_as"))


def assigned_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(entity, surrogate)`` for the distinct ``entities(entity)``: no two entities of
    a kind share one, and none is itself an entity."""
    kind, value = F.substring_index("entity", ":", 1).alias("kind"), F.expr("substr(entity, instr(entity, ':') + 1)").alias("value")
    # Drawing takes longer than reading: a set number of tasks, where few bytes would make one.
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = stored(entities.distinct().select("entity", kind, value), "entities")
    used, waiting, done, attempt = known.select("kind", F.col("value").alias("surrogate")), known, [], 0
    while True:
        drawn = waiting.repartition(tasks, "entity").withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), key, attempt))
        free = drawn.join(used, ["kind", "surrogate"], "left_anti")
        taken = stored(free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")), "surrogates")
        done.append(taken.select("entity", "surrogate"))
        waiting = stored(waiting.join(taken.select("entity"), "entity", "left_anti"), "waiting")
        if waiting.isEmpty():
            break
        used, attempt = used.union(taken.select("kind", "surrogate")), attempt + 1
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def _rendered(mention: Column, surrogates: Column) -> Column:
    """The surrogate in the form of the mention."""
    kind, value = _kind(mention), surrogates[entity_ids(mention)[0]]
    value = F.when((kind == "phone") & F.regexp_replace(mention, r"\D", "").rlike(r"^1\d{10}$"), F.concat(F.lit("1"), value)).otherwise(value)
    upper = (mention == F.upper(mention)) & mention.rlike(r"\p{L}")
    digits = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substr(value, F.length(F.regexp_replace(F.substr(mention, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c)), "")
    title = F.regexp_extract(mention, rf"^(?:{_ANY_TITLE})\.? ", 0)
    person = F.concat(title, F.array_join(F.transform(entity_ids(mention), lambda e: F.initcap(surrogates[e])), " "))
    plain = F.when(upper, F.upper(value)).otherwise(value)
    return F.when(kind == "person", person).when(kind == "key", value).when(kind.isin("email", "secret", "ip"), plain).otherwise(digits)


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; other columns stay.

    People are found by a title, a common given name or words such as "my name is" before
    the name; other names stay.  Secrets are long hexadecimal numbers and keys with a
    known prefix.  ``key`` decides the surrogates: the same key gives the same ones again.
    Texts without entities, null and empty ones too, are returned as they are and are not
    shuffled."""
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    marked = docs.filter(F.col(text).rlike(ENTITY)).withColumn("_found", found)
    marked = marked.withColumn("_ids", F.array_sort(F.array_distinct(F.flatten(F.transform("_found", entity_ids)))))
    marked = marked.withColumn("_set", F.sha2(F.to_json("_ids"), 256))
    members = stored(marked.select("_set", "_ids").dropDuplicates(["_set"]).select("_set", F.explode("_ids").alias("entity")), "members")
    people = stored(same_people(members.select("entity")), "people")
    surrogates = assigned_surrogates(people.select(F.col("known_as").alias("entity")), key).withColumnRenamed("entity", "known_as")
    maps = members.join(people.join(surrogates, "known_as"), "entity").groupBy("_set").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_map"))
    new = F.transform("_found", lambda m: _rendered(m, F.col("_map")))
    between = F.split(text, ENTITY)
    joined = F.array_join(F.transform(F.arrays_zip(between.alias("a"), F.col("_new").alias("b")), lambda p: F.concat(p["a"], F.coalesce(p["b"], F.lit("")))), "")
    replaced = marked.join(maps, "_set").withColumn("_new", new).withColumn(text, joined).select(*(F.col(c) for c in docs.columns))
    return docs.filter(~F.coalesce(F.col(text).rlike(ENTITY), F.lit(False))).union(replaced)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return with_surrogates(read_table(spark, data_dir, "documents"), "documents")
