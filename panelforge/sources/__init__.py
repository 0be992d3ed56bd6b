"""Table readers and the reductions that turn raw loads into current data."""
