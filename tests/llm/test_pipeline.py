import corpus_pipeline
from citylake.runtime import get_checkpoint_dir
from citylake.sources.paths import LakePath
from tests.helpers import create_df, collect_records
from tests.llm.corpora import mutate_text, random_text


def test_pipeline_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    benchmark_text = random_text("item", 30)
    clean_texts = [random_text(seed, 200) for seed in range(12)]
    bad_texts = [
        "too short",
        mutate_text(clean_texts[1], 1, 2),
        f"{random_text('host', 99)} {benchmark_text}",
        None,
    ]
    bad_texts += [clean_texts[0]] * 10
    texts = [f"{text}\nAll rights reserved." for text in clean_texts] + bad_texts
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "benchmark": ("item_id long, text string", [(1, benchmark_text)]),
    }
    for name, table in tables.items():
        create_df(spark, *table).write.parquet(str(tmp_path / f"{name}.parquet"))

    checkpoint_dir = LakePath(spark, get_checkpoint_dir(spark))
    checkpoints_before = set(checkpoint_dir.children())
    actual = sorted(
        tuple(row.values())
        for row in collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    )
    assert actual == [
        (doc_id, text, "en", "web", len(text), 1)
        for doc_id, text in enumerate(clean_texts)
    ]
    assert len(set(checkpoint_dir.children()) - checkpoints_before) == 1
