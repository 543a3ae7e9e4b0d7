import numpy as np
import pyarrow as pa

from corpus_pipeline import drop_contaminated
from tests.llm.corpora import create_documents_df
from tests.llm.test_decontamination import assert_fitted_on_every_passage
from tillhouse.llm.jobs import quality_classifier
from tillhouse.llm.quality import encode_passages


def test_quality_classifier_trains_on_all_labelled_documents_in_large_corpus(
    spark, tmp_path
):
    docs = create_documents_df(
        spark, [f"{doc_id} " + "word " * (doc_id % 97) for doc_id in range(15_000)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "int(doc_id % 97 > 20) AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    network = quality_classifier(spark, str(tmp_path))

    train_rows = docs.where("crc32(binary(string(doc_id))) % 5 != 0").collect()
    bags = encode_passages(pa.array([row.text for row in train_rows]))
    assert np.allclose(network.centre, bags.values.mean(axis=0, dtype=float), rtol=2e-4)
    assert (
        np.mean(
            (network.forward(bags).scores > 0.5)
            == [row.doc_id % 97 > 20 for row in train_rows]
        )
        > 0.97
    )


def test_drop_contaminated_fits_latent_space_on_all_passages(
    spark, tmp_path, monkeypatch
):
    def search(docs, benchmark):
        benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
        assert drop_contaminated(spark, docs, str(tmp_path)).count() == docs.count()

    assert_fitted_on_every_passage(spark, monkeypatch, search)
