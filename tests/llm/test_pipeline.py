"""The pipeline's stages take effect and keep the columns of documents."""

# All texts below are made up for the test.

import corpus_pipeline


def test_stages_on_odd_rows(spark):
    prose = lambda k: " ".join(f"word{(k * 31 + j * j) % 997}" for j in range(90))
    rows = [(k, prose(k) + " mail a.b@mail.example.com", "en", "s", 0) for k in range(30)]
    rows += [rows[0], (40, rows[1][1] + " more", "en", "t", 0), (41, None, None, None, None), (42, "too short", "en", "s", 9), (5, prose(55), "en", "s", 0), (None, prose(77), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_bad_text(spark, docs, "").checkpoint()
    assert kept.columns == docs.columns and kept.where("doc_id in (41, 42)").count() == 0 and kept.count() == 34
    single = corpus_pipeline.drop_near_copies(spark, kept, "").checkpoint()
    assert sorted(r[0] if r[0] is not None else -1 for r in single.select("doc_id").collect()) == sorted([*range(-1, 30), 5])
    masked = corpus_pipeline.mask_personal_data(spark, single, "").checkpoint()
    assert masked.where("text like '%example.com%'").count() == 0 and masked.where("text like '%<email>%'").count() == 30
    mixed = corpus_pipeline.mix_sources(spark, masked, "").checkpoint()
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 3 * masked.count()
    assert corpus_pipeline.pack(spark, mixed, "").selectExpr("max(length)").first()[0] <= 2048
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
