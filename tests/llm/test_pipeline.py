import corpus_pipeline
from cartera.sources.tables import read_table


def test_stages_keep_columns_and_most_documents(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf01), name)
        assert kept.columns == docs.columns
        assert 0.7 * left < kept.count() <= left
        docs, left = kept, kept.count()
    encoded = corpus_pipeline.encode(spark, docs, sf01)
    assert encoded.count() == left and encoded.where("n_tokens * 4 != octet_length(ids)").isEmpty()


def test_no_documents(spark, sf01):
    docs = read_table(spark, sf01, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf01).count() == 0
