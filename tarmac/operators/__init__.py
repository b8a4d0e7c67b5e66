"""Table operators: DataFrame in, DataFrame out, batch or stream alike where Spark allows."""
