"""Every stage of the corpus pipeline on small tables with odd rows; all texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cirrus.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies string, row string"
CALM = " ".join(f"calm{i}" for i in range(60))
TEXTS = [CALM, CALM, None, "", "one", f"{CALM} password=Zk39qLw8", "é ü\n", " ".join(f"late{i}" for i in range(60))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents, of which some repeat and some lack columns, and labels for a few."""
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "x", "y") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "no id", None, None, None, None, None)]
    rows += [(i, f"plain{i} words{i % 9} " + ("zxquab" if i % 3 == 0 else "kind"), "en", "a", None, "x", "y") for i in range(100, 400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(100, 400)] + [(0, 1, 0), (0, 1, 0), (None, None, None), (5, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def _documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, tables, name, stage):
    empty = _documents(spark, tables).limit(0)
    result = stage(spark, empty, tables)
    assert result.count() == 0
    assert name == "encoding" or result.columns == empty.columns


def test_toxic_documents_go_and_clean_ones_stay(spark, tables):
    kept = corpus_pipeline.drop_toxic(spark, _documents(spark, tables), tables).collect()
    assert sum("zxqu" in (r.text or "") for r in kept) == 0
    assert len(kept) == len(TEXTS) + 2 + 200


def test_one_document_stays_per_group(spark, tables):
    documents = _documents(spark, tables).where("doc_id < 100 OR doc_id IS NULL")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, tables).collect()
    ids = [r.doc_id for r in kept]
    assert ids.count(0) == 1 and 1 not in ids and {None, 4, 7} <= set(ids)


def test_masking_keeps_every_row(spark, tables):
    documents = _documents(spark, tables)
    masked = corpus_pipeline.mask_secrets(spark, documents, tables)
    assert masked.schema == documents.schema and masked.count() == documents.count()
    changed = masked.exceptAll(documents).collect()
    assert [r.doc_id for r in changed] == [5]
    assert "Zk39qLw8" not in changed[0].text and changed[0].n_chars == len(changed[0].text)


def test_all_stages_in_turn(spark, tables):
    encoded = corpus_pipeline.run(spark, tables)
    ranks = bpe.read_ranks(bpe.ranks_path())
    texts = {i: b for b, i in ranks.items()}
    rows = encoded.where(F.col("doc_id") < 100).collect()
    assert encoded.count() > 100 and rows
    for row in rows:
        text = b"".join(texts[i] for i in row.ids).decode()
        assert row.n_tokens == len(row.ids)
        assert text == (TEXTS[row.doc_id] or "") or (row.doc_id == 5 and "[SECRET]" in text)
