"""Panel operators: DataFrame in, DataFrame out, all series at once."""
