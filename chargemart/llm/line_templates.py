"""Template-based removal of boilerplate lines, including lines that differ in names, dates or numbers.

As in log parsing, lines are grouped with a fixed-depth parse tree: first by token count, then by leading
tokens. Lines in the same leaf are compared position by position. A line's most frequent tokens within the
leaf are its constants, and the rest are variable fields. The tree path is a hash and the comparison is a count
per position, so results are independent of row order and no leaf has to be collected into a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.llm.corpus import (
    join_results,
    let,
    hint_shuffle_hash,
    read_documents,
    row_key,
    with_struct_fields,
    split_words,
)
from chargemart.operators.joins import lookup_join
from chargemart.runtime import materialize_to_parquet, temporary_spool

WILDCARD = "<*>"

# Tokens containing a digit, an at sign or a URL scheme are masked as variables up front. In scripts written
# without spaces a token can be a whole sentence, so only the run of characters outside those scripts is masked.
_FIELD_CHARACTER = r"[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
VARIABLE_TOKEN = (
    rf"(?<!{_FIELD_CHARACTER}){_FIELD_CHARACTER}*?(?:[0-9@]|://){_FIELD_CHARACTER}*+"
)


def remove_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    *,
    leading_tokens: int = 2,
    min_similarity: float = 0.7,
    keep_first: bool = False,
    spared: DataFrame | None = None,
    protected: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` documents with distinct texts.

    Lines with the same template share their leading tokens and at least ``min_similarity`` of all their tokens.
    With ``keep_first``, each template's lines are retained in the document with the smallest id and in its exact
    duplicates, so identical texts produce identical output. Lines in the ``text`` column of ``spared`` are
    allowlisted in every document. A document that matches a ``text`` in ``protected`` retains that row's
    ``line_numbers``, although those lines still count towards template frequency. Adds ``n_lines``, ``n_removed``
    and ``removed_lines`` (zero-based), overwriting any input columns with those names.

    Exact duplicates of a document, including duplicate rows, count once and do not make its lines boilerplate.
    Neither does repetition within a document of any length. Blank lines are always retained, null and empty texts
    are unchanged, and a text with all lines removed becomes empty. Ids may be null or non-unique.
    """
    texts_df = docs.select(
        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    with temporary_spool(docs.sparkSession) as materialize:
        lines_df = materialize(
            _parse_lines(_explode_lines(texts_df), leading_tokens).select(
                "key", "number", "leaf", "form"
            )
        )
        if spared is not None:
            allowlist_df = materialize(
                _parse_lines(_explode_lines(spared.select("text")), leading_tokens)
                .select("form")
                .distinct()
            )
            lines_df = materialize(
                lookup_join(lines_df, allowlist_df, "form", "left_anti")
            )

        forms_df = materialize(
            _candidate_forms(texts_df, lines_df, min_documents, leading_tokens)
        )
        templates_df = materialize(
            _assign_templates(forms_df, min_documents, min_similarity)
        )
        template = F.coalesce("template", "form").alias("template")
        lines_df = materialize(
            lookup_join(lines_df, templates_df, "form", "left").select(
                "key", "number", template
            )
        )
        removed_df = _find_recurring_lines(
            lines_df, min_documents, keep_first, materialize
        )
        if protected is not None:
            protected_lines_df = protected.select(
                F.xxhash64("text").alias("digest"),
                F.explode("line_numbers").alias("number"),
            )
            removed_df = removed_df.select("key", "key.digest", "number")
            removed_df = lookup_join(
                removed_df,
                materialize(protected_lines_df.distinct()),
                ["digest", "number"],
                "left_anti",
            )
        removed_df = materialize_to_parquet(
            removed_df.groupBy("key").agg(
                F.sort_array(F.collect_set("number")).alias("removed_lines")
            )
        )

    removed_indices = F.coalesce("removed_lines", F.array().cast("array<int>"))

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), removed_indices
        )
        return F.struct(
            F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n").alias(
                text_col
            ),
            F.zeroifnull(F.array_size(lines)).cast("long").alias("n_lines"),
            F.size(removed_indices).cast("long").alias("n_removed"),
            removed_indices.alias("removed_lines"),
        )

    return with_struct_fields(
        join_results(docs, row_key(id_col, text_col), removed_df),
        let(F.split(text_col, "\n"), drop_removed_lines),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text after removing lines whose template recurs across the corpus."""
    return remove_template_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def _explode_lines(texts_df: DataFrame) -> DataFrame:
    """Explode texts into one row per non-blank ``line``, with its zero-based line ``number``."""
    lines_df = texts_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "line")
    ).drop("text")
    return lines_df.filter(F.col("line").rlike(r"\S"))


def _parse_lines(lines_df: DataFrame, leading_tokens: int) -> DataFrame:
    """Add each line's masked ``tokens``, their hash (``form``) and its parse tree ``leaf``.

    Lines that would have no letters left after masking, such as rows of numbers, are left unmasked.
    """
    masked_line = F.when(
        F.col("line").rlike("[0-9@/]"),
        F.regexp_replace("line", VARIABLE_TOKEN, WILDCARD),
    )
    masked_line = let(masked_line, lambda text: F.when(text.rlike(r"\p{L}"), text))
    tree_path = F.size("tokens"), F.slice("tokens", 1, leading_tokens)
    tokenized_df = lines_df.withColumn(
        "tokens", split_words(F.coalesce(masked_line, "line"))
    )
    return tokenized_df.withColumns(
        {"leaf": F.xxhash64(*tree_path), "form": F.xxhash64("tokens")}
    )


def _candidate_forms(
    texts_df: DataFrame, lines_df: DataFrame, min_documents: int, leading_tokens: int
) -> DataFrame:
    """Return the line count and positional token hashes (``cells``) of each form whose leaf could hold a template.

    Tokens are read from one example line per form, which avoids shuffling the tokens of all other lines.
    """
    is_candidate = (F.count("*") >= min_documents) & (F.min("form") != F.max("form"))
    candidate_leaves_df = (
        lines_df.groupBy("leaf")
        .agg(is_candidate.alias("promising"))
        .filter("promising")
        .select("leaf")
    )
    examples_df = (
        lookup_join(lines_df, candidate_leaves_df, "leaf", "left_semi")
        .groupBy("form")
        .agg(
            F.count("*").alias("lines"),
            F.min(F.struct("key", "number")).alias("example"),
        )
        .groupBy("example.key")
        .agg(F.collect_list(F.struct("example.number", "lines")).alias("wanted"))
    )

    def extract_example_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda x: F.struct(lines[x.number].alias("line"), x.lines.alias("lines")),
        )

    example_lines_df = texts_df.join(hint_shuffle_hash(examples_df), "key").select(
        F.inline(let(F.split("text", "\n"), extract_example_lines))
    )
    forms_df = _parse_lines(example_lines_df, leading_tokens)
    token_hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64("leaf", position, token)
    )
    return forms_df.select("form", "lines", token_hashes.alias("cells")).dropDuplicates(
        ["form"]
    )


def _assign_templates(
    forms_df: DataFrame, min_documents: int, min_similarity: float
) -> DataFrame:
    """Compute each form's ``template`` by hashing the top ``min_similarity`` fraction of its cells by support, with ties."""
    min_constants = (
        F.ceil(F.round(F.size("cells") * min_similarity, 6)).cast("int").alias("needed")
    )
    cells_df = forms_df.select(
        "form", "lines", min_constants, F.explode("cells").alias("cell")
    )
    support_df = (
        cells_df.groupBy("cell")
        .agg(F.sum("lines").alias("support"))
        .filter(F.col("support") >= min_documents)
    )
    ranked_df = (
        lookup_join(cells_df.drop("lines"), support_df, "cell", spread_by="form")
        .groupBy("form", "needed")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "cell")), asc=False).alias(
                "ranked"
            )
        )
        .filter(F.size("ranked") >= F.col("needed"))
    )
    support_threshold = F.get("ranked", F.col("needed") - 1)["support"]
    constants = F.filter("ranked", lambda x: x.support >= support_threshold)["cell"]
    return ranked_df.select(
        "form", F.xxhash64(F.sort_array(constants)).alias("template")
    )


def _find_recurring_lines(
    lines_df: DataFrame,
    min_documents: int,
    keep_first: bool,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return lines with a recurring template. With ``keep_first``, exclude those in the template's first text."""
    n_texts = F.count_distinct("key.digest").alias("texts")
    first_id = F.min("key.id").alias("first")
    template_stats_df = lines_df.groupBy("template").agg(n_texts, first_id)
    removed_df = lookup_join(
        lines_df,
        materialize(template_stats_df.filter(F.col("texts") >= min_documents)),
        "template",
    )
    if keep_first:
        # Several texts can share the smallest id, so break ties by digest.
        first_lines_df = removed_df.filter(F.col("key.id").eqNullSafe(F.col("first")))
        retained_digests_df = materialize(
            first_lines_df.groupBy("template").agg(F.min("key.digest").alias("keeper"))
        )
        removed_df = lookup_join(lines_df, retained_digests_df, "template").filter(
            F.col("key.digest") != F.col("keeper")
        )
    return removed_df
