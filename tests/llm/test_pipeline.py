import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from pricestrata.sources.scratch import stage
from tests.llm.corpus import generate_text

FOOTER = "All our pages end with this line"
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
        "row": "string",
    }
)


def write_corpus(folder, docs):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    labelled_ids = [*range(30), *range(100, 120)]
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(doc_id < 100) for doc_id in labelled_ids],
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    benchmark = {"item_id": [1], "text": [generate_text(777, 20)]}
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean_texts = {n: generate_text(n, 100 + 30 * n) for n in range(40)}
    docs = [
        (n, f"{text}\n{FOOTER}" if n % 2 else text) for n, text in clean_texts.items()
    ]
    # Generate synthetic low-quality documents by corrupting the clean text.
    docs += [(100 + n, "$$$ ".join(clean_texts[n].upper().split())) for n in range(25)]
    duplicates = [
        (200, clean_texts[38]),
        (201, clean_texts[38] + " ka"),
        (4, clean_texts[4]),
    ]
    contaminated_doc = (300, f"{generate_text(300, 200)} {generate_text(777, 20)}")
    corpus_dir = write_corpus(tmp_path, [*docs, *duplicates, contaminated_doc])

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        stage_outputs.append(docs_df.collect())
    ids_by_stage = [sorted(row.doc_id for row in rows) for rows in stage_outputs]
    assert (
        ids_by_stage[0] == ids_by_stage[1] == sorted([*clean_texts, 4, 200, 201, 300])
    )
    assert ids_by_stage[2:4] == [[*clean_texts, 300], [*clean_texts]] and set(
        ids_by_stage[4]
    ) == set(clean_texts)
    assert sorted(stage_outputs[3]) == [
        (n, text, None, len(text), None) for n, text in clean_texts.items()
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
