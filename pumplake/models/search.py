"""Retrieve the daily documents that answer engineers' questions.

Documents consist of numeric readings and have no terms in common with questions. The index therefore stores each
document's *measures*, parsed from its lines, and a document is relevant if it satisfies all of a question's filters.

A question is compared only with the documents in its *scope*. The scope is its wells, if it names any. Otherwise, if it
asks about one measure, the scope is each day's top documents by that measure, regardless of fleet size. Only the
remaining questions are compared with the whole fleet. Large scopes are hash-partitioned into blocks, and only a
question's top documents in each block are emitted as rows.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumplake.models.questions import (
    EARLIEST,
    LATEST,
    REQUEST_SCHEMA,
    build_sensor_vocabulary,
    understand,
)
from pumplake.operators.joins import null_safe_join
from pumplake.operators.spreading import spread
from pumplake.schema import RUN_KEY, RUN_NUMBER, WELL
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.table import Table

# The value reported by a failed gauge.
FAILED_GAUGE_SENTINEL = -999

# Approximate limit on the documents per block, and on the questions evaluated against a block at a time.
BLOCK_ROWS = 50_000

# Approximate size of a document's measures, or a question's conditions, relative to one reading.
_ROW_WEIGHT = 8

_DOCUMENT_COLUMNS = ["id", *RUN_KEY, "fecha"]
_BLOCK_KEY = ["scope", "block", "turn"]
_TIMESTAMP_PREFIX_WIDTH = len("yyyy-MM-dd HH:mm | ")

# A ranking is a sign followed by a measure name. A missing measure defaults to -Infinity before the sign is applied.
_SCORE_SQL = "coalesce(measures[substr(ranking, 2)], double('-Infinity')) * if(startswith(ranking, '+'), 1, -1)"


def get_index_table(lake: Lake) -> Table:
    return lake.gold("document_measures")


def build_index(lake: Lake, documents: DataFrame) -> None:
    """Write the index table, with one row per document and its ``measures``."""
    lines = documents.selectExpr(
        *_DOCUMENT_COLUMNS, "explode(split(content, '\\n')) AS line"
    ).selectExpr(
        *_DOCUMENT_COLUMNS,
        "substring_index(line, ': ', -1) AS cell",
        f"substring(line, {_TIMESTAMP_PREFIX_WIDTH + 1}, length(line) - length(cell) - {_TIMESTAMP_PREFIX_WIDTH + 2}) AS sensor",
        "if(cell = 'null', null, try_cast(cell AS double)) AS value",
        "if(abs(value) < double('Infinity'), value, null) AS level",
    )
    sensor_stats = lines.groupBy(*_DOCUMENT_COLUMNS, "sensor").agg(
        F.expr("max(level) AS high"),
        F.expr("-min(level) AS low"),
        F.expr("count_if(sensor = 'corriente' AND level = 0) AS standstills"),
        F.expr(f"count_if(level = {FAILED_GAUGE_SENTINEL}) AS failures"),
        F.expr("count_if(value IS NULL) AS gaps"),
    )
    extremes_sql = "array(struct('high:' || sensor, high AS level), struct('low:' || sensor, low AS level))"
    counts_sql = ", ".join(
        f"'{name}', double(sum({name}))" for name in ("standstills", "failures", "gaps")
    )
    measures = F.expr(
        f"map_concat(map_from_entries(flatten(collect_list({extremes_sql}))), map({counts_sql})) AS measures"
    )
    get_index_table(lake).create_or_replace(
        sensor_stats.groupBy(*_DOCUMENT_COLUMNS).agg(measures)
    )


def search(lake: Lake, questions: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` relevant documents, with their ``rank``, for each ``question_id`` and ``question``.

    Documents are ranked by the requested record (max or min), or otherwise by how strongly they satisfy the first
    condition, and then by most recent date. A record question returns only the documents tied for the best score.
    A question whose ``status`` is 'no_match' or 'unrelated' rather than 'answered' gets one row with no document.
    """
    index = get_index_table(lake).read()
    requests = materialize(_parse_requests(questions, index), "requests")
    candidates = materialize(_select_candidates(index, requests, top), "candidates")

    rank_window = Window.partitionBy("question_id").orderBy(
        F.desc("score"), F.desc("fecha"), "id"
    )
    hits = (
        _finalists(requests, candidates, top)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
        .withColumn("best", F.first("score").over(rank_window))
        .filter("record IS NULL OR score = best")
    )
    status_sql = "CASE WHEN rank > 0 THEN 'answered' WHEN size(scopes) > 0 THEN 'no_match' ELSE 'unrelated' END AS status"
    return requests.join(hits, "question_id", "left").selectExpr(
        "question_id", "question", status_sql, "rank", *_DOCUMENT_COLUMNS
    )


def _parse_requests(questions: DataFrame, index: DataFrame) -> DataFrame:
    """Parse each question into a request with its ``ranking`` and ``scopes``. Any indexed sensor can be queried."""
    measure_names = (
        index.selectExpr("explode(map_keys(measures)) AS name")
        .filter("startswith(name, 'high:')")
        .distinct()
    )
    vocabulary = build_sensor_vocabulary(
        name.removeprefix("high:") for (name,) in measure_names.collect()
    )
    parse_udf = F.udf(
        partial(understand, vocabulary=vocabulary), REQUEST_SCHEMA, useArrow=True
    )
    return questions.select(
        "question_id", "question", F.inline(F.array(parse_udf("question")))
    ).selectExpr(
        "*",
        "size(conditions) + int(record IS NOT NULL) AS n_measures",
        """coalesce('+' || record, if(get(conditions, 0).wanted, '+', '-') || get(conditions, 0).measure, '+')
            AS ranking""",
        f"""CASE WHEN size(wells) > 0 THEN wells
                 WHEN run IS NOT NULL OR n_measures > 1 THEN array('fleet')
                 WHEN n_measures = 1 OR first_day > {EARLIEST} OR last_day < {LATEST} THEN array(ranking)
                 ELSE array() END AS scopes""",
    )


def _select_candidates(index: DataFrame, requests: DataFrame, top: int) -> DataFrame:
    """Return the candidate documents for every scope.

    The distinct rankings are safe to collect: there are at most four per sensor, plus a few others.
    """
    requested_rankings = (
        requests.filter("array_contains(scopes, ranking)").select("ranking").distinct()
    )
    rankings = F.lit([ranking for (ranking,) in requested_rankings.collect()]).cast(
        "array<string>"
    )
    scored = index.withColumn("ranking", F.explode(rankings)).selectExpr(
        *_DOCUMENT_COLUMNS, "ranking", f"{_SCORE_SQL} AS score"
    )
    daily_window = Window.partitionBy("ranking", "fecha").orderBy(F.desc("score"), "id")
    top_per_day = scored.withColumn("place", F.row_number().over(daily_window)).filter(
        F.col("place") <= top
    )
    return (
        index.selectExpr("*", f"{WELL} AS scope")
        .union(
            null_safe_join(index, top_per_day, _DOCUMENT_COLUMNS).selectExpr(
                *index.columns, "ranking"
            )
        )
        .union(index.selectExpr("*", "'fleet'"))
        .selectExpr("*", "(year(fecha) * 100 + month(fecha)) * 100 + day(fecha) AS day")
        .dropna(subset=["scope", "day"])
    )


def _finalists(requests: DataFrame, candidates: DataFrame, top: int) -> DataFrame:
    """Return each question's ``top`` relevant documents in every block of its scopes, with their ``score``."""
    request_columns = [
        "question_id",
        "run",
        "first_day",
        "last_day",
        "conditions",
        "record",
        "ranking",
    ]
    scoped_requests = requests.select(
        *request_columns, F.explode("scopes").alias("scope")
    )
    num_blocks = _scope_partition_count(candidates)
    num_request_batches = _scope_partition_count(scoped_requests)
    salted_requests = scoped_requests.withColumn(
        "turn", F.pmod(F.hash("question_id"), num_request_batches)
    )
    salted_requests = salted_requests.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    salted_candidates = candidates.withColumn("block", F.pmod(F.hash("id"), num_blocks))
    salted_candidates = salted_candidates.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), num_request_batches - 1))
    )

    estimated_size = _ROW_WEIGHT * (salted_requests.count() + salted_candidates.count())
    grouped_requests, grouped_candidates = (
        spread(df, estimated_size, *_BLOCK_KEY).groupBy(*_BLOCK_KEY)
        for df in (salted_requests, salted_candidates)
    )
    fields = [
        *requests.select("question_id", "record").schema,
        *candidates.select(*_DOCUMENT_COLUMNS).schema,
    ]
    schema = StructType(fields).add("score", "double").toNullable()
    return grouped_requests.cogroup(grouped_candidates).applyInArrow(
        lambda asked, block: _top_matches_in_block(asked, block, top), schema
    )


def _scope_partition_count(df: DataFrame) -> Column:
    """Return a column with the number of partitions for each row's scope. Only the few large scopes are collected."""
    large_scopes = (
        df.groupBy("scope").count().filter(F.col("count") > BLOCK_ROWS).collect()
    )
    return F.coalesce(
        *[
            F.when(F.col("scope") == scope, -(-row_count // BLOCK_ROWS))
            for scope, row_count in large_scopes
        ],
        F.lit(1),
    )


def _top_matches_in_block(asked: pa.Table, block: pa.Table, top: int) -> pa.Table:
    """Return each request's ``top`` matches in the block using vectorized filters. NaN marks a missing measure."""
    block = block.sort_by([("day", "descending"), ("id", "ascending")])
    negated_days = -block["day"].to_numpy().astype(np.int64)

    @cache
    def get_measure(name: str) -> np.ndarray:
        return pc.map_lookup(
            block["measures"], pa.scalar(name, block["measures"].type.key_type), "first"
        ).to_numpy()

    @cache
    def get_run_mask(run: str) -> np.ndarray:
        return (
            pc.equal(block[RUN_NUMBER].cast(pa.string()), run)
            .fill_null(False)
            .to_numpy()
        )

    request_indices = []
    document_indices = []
    scores = []
    for request_index, request in enumerate(asked.to_pylist() if len(block) else []):
        date_slice = slice(
            negated_days.searchsorted(-request["last_day"]),
            negated_days.searchsorted(-request["first_day"], "right"),
        )
        mask = np.ones(len(negated_days[date_slice]), bool)
        if request["run"] is not None:
            mask &= get_run_mask(request["run"])[date_slice]
        for condition in request["conditions"]:
            mask &= (
                get_measure(condition["measure"])[date_slice] > condition["limit"]
            ) == condition["wanted"]
        if request["record"] is not None:
            mask &= ~np.isnan(get_measure(request["record"])[date_slice])
        match_indices = date_slice.start + np.flatnonzero(mask)
        ranking_values = get_measure(request["ranking"][1:])[match_indices]
        match_scores = np.where(np.isnan(ranking_values), -np.inf, ranking_values) * (
            1 if request["ranking"][0] == "+" else -1
        )
        if len(match_indices) > top > 0:
            top_mask = match_scores >= np.partition(match_scores, -top)[-top]
            match_indices = match_indices[top_mask]
            match_scores = match_scores[top_mask]
        top_indices = np.argsort(-match_scores, kind="stable")[:top]
        request_indices += [request_index] * len(top_indices)
        document_indices += match_indices[top_indices].tolist()
        scores += match_scores[top_indices].tolist()

    matched_requests = asked.select(["question_id", "record"]).take(
        pa.array(request_indices, pa.int64())
    )
    matched_documents = block.select(_DOCUMENT_COLUMNS).take(
        pa.array(document_indices, pa.int64())
    )
    columns = [
        *matched_requests.columns,
        *matched_documents.columns,
        pa.array(scores, pa.float64()),
    ]
    return pa.table(
        columns, names=[*matched_requests.column_names, *_DOCUMENT_COLUMNS, "score"]
    )
