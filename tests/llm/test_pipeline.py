import pandas as pd
import pytest

import corpus_pipeline
from sparkcurves.llm.jobs import WORD_TOKENIZER
from tests.llm.test_packing import PIECE_COLUMNS, assert_contiguous, expected_pieces
from tests.llm.texts import replace_random_words, reference_token_ids, random_text
from tests.support.frames import assert_rows_equal, collect_to_pandas

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "host",
    "n_removed_lines",
    "component_id",
    "ids",
    "row",
)
MENU = "home about contact"
NOTICES = ["all rights reserved", "we use cookies"]


def test_each_stage_removes_expected_documents(spark, libraries, tmp_path):
    # Synthetic test documents.
    clean = {doc_id: random_text(doc_id, 150) for doc_id in range(30)} | {
        30: random_text(30, 30_000)
    }
    with_boilerplate = {doc_id: f"{MENU}\n{clean[doc_id]}" for doc_id in range(10)}
    duplicates = {
        40: clean[0],
        41: replace_random_words(clean[11], 1, 0),
        42: clean[12].title(),
    }
    duplicates |= dict.fromkeys(range(43, 46), clean[13])
    all_boilerplate = {
        50 + n: "\n\n".join([random_text(50, 60), *NOTICES[:n]]) for n in range(3)
    }
    with_boilerplate |= {
        doc_id: "\n".join([clean[doc_id], *NOTICES]) for doc_id in range(14, 17)
    }
    toxic = {
        doc_id: f"{random_text(doc_id, 80)} you nitwit, you dimwit"
        for doc_id in range(60, 75)
    }
    low_quality = {
        80: None,
        81: "",
        82: "too short",
        83: random_text(83, 90).replace(" ", " | "),
    }
    texts = (
        clean | with_boilerplate | duplicates | all_boilerplate | toxic | low_quality
    )
    rows = [
        (doc_id, text, None, "site", len(text or "")) for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[20]], SCHEMA)
    docs = docs.selectExpr("*", *[f"'mine' AS {name}" for name in CONFLICTING_COLUMNS])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = pd.DataFrame(
        {"doc_id": list(texts), "toxic": [int(i in toxic) for i in texts]}
    )
    labels.to_parquet(tmp_path / "labels.parquet")

    pieces = collect_to_pandas(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    remaining_ids = set(texts)
    for (name, _), removed in zip(
        corpus_pipeline.STAGES, [low_quality, toxic, all_boilerplate, duplicates]
    ):
        stage_df = pd.read_parquet(tmp_path / "out" / name)
        remaining_ids = remaining_ids - set(removed)
        assert set(stage_df.doc_id) == remaining_ids
        assert list(stage_df) == docs.columns and (
            stage_df[list(CONFLICTING_COLUMNS)] == "mine"
        ).all(axis=None)
        assert stage_df.n_chars.tolist() == stage_df.text.map(len).tolist()
    ids = {
        doc_id: reference_token_ids(libraries[WORD_TOKENIZER], text)
        for doc_id, text in clean.items()
    }
    assert_rows_equal(pieces[PIECE_COLUMNS], expected_pieces(ids, 2048))
    assert_contiguous(pieces, 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_row(spark, sample_dir, name, stage):
    null_df = spark.createDataFrame([(None,) * 5], SCHEMA)
    assert stage(spark, null_df.limit(0), sample_dir).collect() == []
    assert len(stage(spark, null_df, sample_dir).collect()) == (name != "quality_rules")
