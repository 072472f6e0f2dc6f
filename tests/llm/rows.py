"""Made-up documents with odd rows, and plain versions of shared rules."""

import re

WHITE = "\x20\x09-\x0d"
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string, component string"


def words(text):
    return re.findall(f"[^{WHITE}]+", text or "")


def documents(spark, texts, langs=("en",), sources=("a",)):
    """A document per text, with columns whose names clash with results."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


SHARED = "This line stands in several of the made-up documents."
TEXTS = [
    None,
    "",
    " \n\t\n",
    "one",
    "two words",
    f"First.\n{SHARED}\nLast   line, with a no-break space.",
    f"Other.\n  {SHARED.upper()}  \n{SHARED}\nEnd.",
    f"{SHARED}",
    f"{SHARED}\n\n",
    "äöü ß 漢字 " * 30,
    "the quick brown fox jumps over the lazy dog and runs away from it " * 3000,
    "the quick brown fox jumps over the lazy dog and runs away from it " * 3000,
    "a\x0bb\x0cc\x1fd\x85e f " * 20,
]


def repeated(spark):
    """The made-up documents, some of them twice, and some without an id, language or source."""
    docs = documents(spark, TEXTS, langs=("en", None), sources=("a", None, "b"))
    nameless = docs.where("doc_id % 2 = 1").selectExpr("CAST(NULL AS long) AS doc_id", *docs.columns[1:])
    return docs.union(docs.where("doc_id > 4")).union(nameless)
