from spokewise.llm.line_dedup import drop_shared_lines
from tests.llm.samples import documents, odd_texts

SHARED = "This line is found in many documents"


def test_shared_lines_stay_in_the_largest_document_only(spark):
    texts = [f"one\n{SHARED}", f"  {SHARED.upper()}\t\ntwo", f"{SHARED}\nthree\n{SHARED}", "four"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(documents(spark, texts, n_lines=7)).collect()}
    assert got == {0: ("one", 2, 1), 1: ("two", 2, 1), 2: (texts[2], 3, 0), 3: ("four", 1, 0)}


def test_two_holders_and_short_lines_are_left_alone(spark):
    texts = [SHARED, SHARED, "short line", "short line", "short line"]
    assert all(r.n_dropped == 0 for r in drop_shared_lines(documents(spark, texts)).collect())


def test_only_ascii_case_and_space_are_ignored(spark):
    texts = ["É is the first letter here", "é is the first letter here", "É IS THE FIRST LETTER HERE", " É is the first letter here"]
    assert all(r.n_dropped == 0 for r in drop_shared_lines(documents(spark, texts)).collect())


def test_odd_rows_keep_their_text(spark):
    docs = documents(spark, odd_texts())
    got = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    for i, text in enumerate(odd_texts()):
        assert got[i].text == (text or "") and got[i].n_lines == (text or "").count("\n") + 1
    assert drop_shared_lines(documents(spark, [])).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    docs = documents(spark, [SHARED + "\nx", SHARED, SHARED])
    got = drop_shared_lines(docs.union(docs.where("doc_id = 0")).union(docs.selectExpr("null", "text", "lang", "source", "n_chars")))
    texts = sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in got.collect())
    assert texts == [(-1, SHARED), (-1, SHARED), (-1, SHARED + "\nx"), (0, "x"), (0, "x"), (1, ""), (2, SHARED)]
