"""Small document tables for the corpus operators, odd rows included."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, sources=None, langs=None):
    """One document per text, numbered from 0."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else "a", len(t) if t is not None else None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd(docs):
    """``docs`` with columns whose names the operators use themselves."""
    return docs.selectExpr("*", "doc_id as row", "text as ids", "n_chars as hash", "source as host", "text as items")
