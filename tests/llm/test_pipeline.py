from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chargemart.llm import byte_bpe
from chargemart.llm.byte_bpe import decode
from chargemart.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_records,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_removed string"


def write_corpus(spark, data_dir, docs, benchmark_items):
    rows = [
        (n, text, lang, None, len(text) if text else None, "own", "own")
        for n, text, lang in docs
    ]
    create_documents_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_documents_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean_docs = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    benchmark_item = generate_text(rng, 30)
    long_text = generate_text(rng, 20_000)
    footer = "\nread {} times today"
    docs = [
        (n, text + footer.format(n) * (n < 8), lang) for n, text, lang in clean_docs
    ]
    docs += [
        docs[9],
        (None, long_text, None),
        (31, f"{long_text} kari", "aa"),
        (32, clean_docs[10][1].upper(), "aa"),
        (33, f"{generate_text(rng, 100)} {benchmark_item}", "aa"),
        (34, "qxj wvp fgd " * 30, None),
        (35, None, "aa"),
        (36, "", None),
    ]
    result = collect_records(
        decode(
            corpus_pipeline.run(
                spark, write_corpus(spark, tmp_path, docs, [benchmark_item])
            )
        )
    )

    expected = [
        (0, docs[0][1]),
        *((n, text) for n, text, _ in clean_docs[1:]),
        (31, f"{long_text} kari"),
    ]
    assert (
        sorted((row["doc_id"], row["decoded"].decode()) for row in result) == expected
    )
    assert all(row["n_chars"] == len(row["decoded"].decode()) for row in result)
    assert all(row["score"] == row["n_removed"] == "own" for row in result)


def test_deduplicates_copies_of_first_document_with_boilerplate(spark, tmp_path):
    rng = Random(0)
    footer = generate_text(rng, 40)
    bodies = [generate_text(rng, 60) for _ in range(6)]
    docs = [
        (n, f"{body}\n{footer}", "aa")
        for n, body in enumerate([*bodies, bodies[0], bodies[0]])
    ]
    result = collect_records(
        decode(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs, [])))
    )
    expected = list(enumerate([docs[0][1], *bodies[1:]]))
    assert (
        sorted((row["doc_id"], row["decoded"].decode()) for row in result) == expected
    )


@pytest.mark.parametrize("edited", [False, True])
def test_drops_benchmark_leak_that_starts_and_ends_in_boilerplate(
    spark, tmp_path, edited
):
    # The benchmark item and its leaked copies, verbatim or edited, are synthetic.
    rng = Random(0)
    prefix, head, middle, tail, suffix, footer = (
        generate_text(rng, 12) for _ in range(6)
    )
    benchmark_item = f"{head}\n{middle}\n{tail}"
    leaked_text = (
        benchmark_item.replace(middle, f"{middle} kari") if edited else benchmark_item
    )
    contaminated_texts = [
        f"{generate_text(rng, 10)}\n\n{prefix} {leaked_text} {suffix}" for _ in range(6)
    ]
    clean_texts = [generate_text(rng, 80) for _ in range(6)]
    docs = [
        (n, f"{text}\n{footer}", "aa")
        for n, text in enumerate([*clean_texts, *contaminated_texts])
    ]
    data_dir = write_corpus(spark, tmp_path, docs, [benchmark_item])

    assert sorted(
        row["doc_id"] for row in collect_records(corpus_pipeline.run(spark, data_dir))
    ) == list(range(6))
    cleaned = collect_records(
        corpus_pipeline.remove_boilerplate(
            spark, read_table(spark, data_dir, "documents"), data_dir
        )
    )
    assert sorted(row["text"] for row in cleaned) == sorted(
        [docs[0][1], *clean_texts[1:], *contaminated_texts]
    )


def test_only_contaminated_lines_are_exempt_and_still_count_as_boilerplate(
    spark, tmp_path
):
    # The benchmark item and its leaked copies are synthetic.
    benchmark_item = "one two three\nfour five six"
    leak_head = "One, two: three!"
    leak_tail = "(four five six)"
    banner = "欢迎 it's Straße\n* * *"
    words = ["red", "green", "blue", "black"]
    texts = [f"{banner}\n{leak_head}\nfirst\nthe end", f"{leak_head}\nsecond"]
    texts += [f"{word}\n{banner}\n{leak_head}\n{leak_tail}\nthe end" for word in words]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(n, text, "aa") for n, text in enumerate(texts)],
        [benchmark_item],
    )

    cleaned = collect_records(
        corpus_pipeline.remove_boilerplate(
            spark, read_table(spark, data_dir, "documents"), data_dir
        )
    )
    expected = [
        texts[0],
        "second",
        *(f"{word}\n{leak_head}\n{leak_tail}" for word in words),
    ]
    assert sorted((row["doc_id"], row["text"]) for row in cleaned) == list(
        enumerate(expected)
    )


def test_tokenize_stage_reports_round_trip_status(spark, tmp_path, monkeypatch):
    def collect_round_trip_flags():
        docs_df = create_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, "Upper Case")]
        ).withColumn("decoded", F.lit("own"))
        result = collect_records(
            corpus_pipeline.tokenize(spark, docs_df, str(tmp_path))
        )
        assert all(row["decoded"] == "own" and "text" not in row for row in result)
        return Counter((row["doc_id"], row["round_trip"]) for row in result)

    # Fault injection: this codec lowercases its input.
    class LossyCodec(byte_bpe.ByteCodec):
        def encode(self, text, slice_chars):
            return super().encode(text.lower(), slice_chars)

    unaffected = [(n, True) for n, _ in EDGE_CASE_ROWS]
    assert collect_round_trip_flags() == Counter([*unaffected, (1, True)])
    monkeypatch.setattr(byte_bpe, "ByteCodec", LossyCodec)
    assert collect_round_trip_flags() == Counter([*unaffected, (1, False)])


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result_df.collect() == [] for result_df in results)
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [901, 902, 903, None]),
        ("line_dedup", []),
        ("near_dedup", [902, 903, None, 904]),
        ("decontamination", []),
        ("byte_bpe", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, dropped):
    data_dir = write_corpus(
        spark, tmp_path, [(n, text, None) for n, text in EDGE_CASE_ROWS], [None, ""]
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = collect_records(
        stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    )
    assert Counter(row["doc_id"] for row in result) == Counter(
        n for n, _ in EDGE_CASE_ROWS
    ) - Counter(dropped)


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    calls = []

    def patch_stages(**conditions):
        def make_stage(name):
            return lambda _, docs_df, __: calls.append(name) or docs_df.filter(
                conditions[name]
            )

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )

    def run_and_collect_ids():
        return sorted(
            row["doc_id"]
            for row in collect_records(
                corpus_pipeline.run(spark, data_dir, str(tmp_path / "output"))
            )
        )

    data_dir = write_corpus(spark, tmp_path, [(n, "text", "aa") for n in range(4)], [])
    patch_stages(first="doc_id > 0", second="assert_true(doc_id < 3) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        run_and_collect_ids()
    patch_stages(first="doc_id > 0", second="doc_id < 3")
    assert run_and_collect_ids() == run_and_collect_ids() == [1, 2]
    assert calls == ["first", "second", "second"]

    spark.read.parquet(f"{data_dir}/documents.parquet").write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert run_and_collect_ids() == [1, 1, 2, 2]


def test_cli_prints_summary_and_output_path(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(1, "one two", "aa"), (2, "One two", "aa"), (3, None, None)],
        [],
    )
    corpus_pipeline.main([data_dir, "--output", str(tmp_path / "output")])
    summary, _, output_path = capsys.readouterr().out.strip().partition(" are in ")
    assert summary == "1 documents with 2 tokens"
    assert [
        row["decoded"]
        for row in collect_records(decode(spark.read.parquet(output_path)))
    ] == [b"one two"]
