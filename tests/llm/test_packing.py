"""Near-duplicates in packed sequences."""

from psephos.llm.queries import packed_documents


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    base = " ".join(f"w{i}" for i in range(100))
    texts = [base, base.upper(), base + " more", base.replace(" ", "  "), "something else"]
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    placed = {r["doc_id"]: r["bin"] for r in packed_documents(spark, str(tmp_path)).collect()}
    assert len(placed) == 5 and len({placed[i] for i in range(4)}) == 4
