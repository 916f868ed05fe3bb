"""Small document tables for the tests, with the odd rows that every operator must take."""

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, length long, ids string, score string, owner string"

WORDS = "the river runs past old mills and slow barges carry grain to towns where market days bring people from far".split()


def prose(seed, size=60):
    """Words in an order that depends on ``seed``."""
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + "x" * ((seed + i) % 3) for i in range(size))


def documents(spark, texts, first=0, lang="en"):
    """One document for each text, numbered from ``first``, with columns that clash with operators' own names."""
    rows = [(first + i, t, lang, "src1", len(t or ""), 1, "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def odd_documents(spark):
    """Nulls in every column, empty, blank, letterless and very long texts, and repeated rows."""
    texts = [None, "", " \n\t ", "12 !? 34", "x" * 50_000, "word " * 20_000, prose(1), "İé 日本語 😀 ▁ \u2003 end", "<|endoftext|>"]
    rows = [(i, t, None, None, None, None, None, None, None) for i, t in enumerate(texts)]
    rows += [(None, prose(2), None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows + rows[6:7], DOCUMENT)


def empty(spark):
    return spark.createDataFrame([], DOCUMENT)
