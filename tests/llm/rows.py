"""Small made-up tables for the corpus operators' tests."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0, **columns):
    """Documents with the given texts; further columns (that an operator should ignore) by name."""
    rows = [(first + i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    for name, value in columns.items():
        df = df.selectExpr("*", f"{value} as {name}")
    return df
