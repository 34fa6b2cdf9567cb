import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (id, text) or (id, text, source) rows."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """NULLs, empty, blank, very long and repeated texts, and extra columns whose names an operation might use itself."""
    long_text = " ".join(f"word{i}" for i in range(30_000))
    rows = [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, long_text, "b"), (5, "same text twice here ok", "b"),
            (6, "same text twice here ok", "b"), (6, "same text twice here ok", "b"), (None, "no id at all", "c"),
            (8, "x" * 70_000, "c")]
    found = documents(rows)
    for name in ("suspect", "digest", "best", "copy_no", "draw", "toxicity", "found", "quality", "Text_Hash", "lane"):
        found = found.selectExpr("*", f"'kept' AS {name}")
    return found


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])
