"""Small invented documents that the tests build their tables from."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n_words, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n_words))


def odd_texts():
    """Texts that need care: missing, blank, very short, very long, without spaces, outside the basic plane."""
    rng = random.Random(1)
    long_text = "\n".join(sentence(rng, 12) for _ in range(6000))
    return [None, "", " \n\t ", "a", "a b", "x" * 70_000, long_text, "Ünï 𝒳𝒴   é", "1 2 3 !!", "same text here", "same text here"]


def documents(spark, texts, **extra):
    """One document per text; ``extra`` adds constant columns, whose names may clash with results."""
    rows = [(i, text, "en", f"s{i % 3}" if i % 4 else None, None if text is None else len(text)) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    for name, value in extra.items():
        df = df.selectExpr("*", f"{value} as {name}")
    return df
