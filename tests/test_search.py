"""Tests for document search, using synthetic questions and documents."""

from datetime import date

from pumplake.models import queries, search
from tests.building import make_df, collect_rows
from tests.comparing import stated

DAILY_READINGS = {
    "hot": (
        "107",
        1,
        "2022-03-08",
        {"temperatura": [131.0, "nan"], "corriente": [40.0], "presion": [50.0]},
    ),
    "limit": (
        "107",
        1,
        "2022-03-09",
        {"temperatura": [130.0, "inf"], "corriente": [0.0], "presion_descarga": [90.0]},
    ),
    "failed": (
        "107",
        2,
        "2022-04-01",
        {"temperatura": [-999.0, 131.0], "corriente": [45.5, "null"]},
    ),
    "padded": ("0107", 2, "2022-03-08", {"temperatura": [140.0], "corriente": [0.0]}),
    "novel": ("8", 1, "2023-01-31", {"Presión: casing": [7.0]}),
}

EXPECTED_MATCHES = {
    "What happened in well 107 on 2022-03-08?": ["hot"],
    "Show the submersible pump of well 107": ["failed", "limit", "hot"],
    "Days with no overheating": ["novel", "limit"],
    "Days with temperature above 130 °C in March 2022": ["padded", "hot"],
    "¿QUÉ PASÓ  EN CAMPO-0107 el 8 de marzo de 2022?": ["padded"],
    "Sin prisa. Días con presio\u0301n de descarga mayor que 40": ["limit"],
    "Days with presion: casing over 6.5": ["novel"],
    "I am currently writing. May I see wells 8 or 0107 after March 8, 2022?": ["novel"],
    "Days between 9 March 2022 and 1 April 2022": ["failed", "limit"],
    "Días antes del 2022-03-09 con bomba parada": ["padded"],
    "Days with standstills but without amperage over 10 A and with no temperature under 135": [
        "padded"
    ],
    "Days with failed gauges and with missing values in 2022": ["failed"],
    "Días del equipo 2": ["failed", "padded"],
    "The highest motor temperature in well 107": ["failed", "hot"],
    "El mínimo de corriente sin sobrecalentamiento": ["limit"],
    "The lowest current": ["limit", "padded"],
    "The peak voltage": ["no_match"],
    "Days with overheating and without overheating": ["no_match"],
    "Which pump is currently failing?": ["unrelated"],
    " ": ["unrelated"],
    None: ["unrelated"],
}


def test_search_returns_documents_matching_all_conditions(spark, lake):
    def make_document(
        doc_id: str, well: str, run: int, day: str, values: dict
    ) -> tuple:
        lines = [
            f"{day} 00:00 | {sensor}: {value}"
            for sensor in values
            for value in values[sensor]
        ]
        return doc_id, "\n".join(lines), well, run, date.fromisoformat(day)

    rows = [make_document(doc_id, *fields) for doc_id, fields in DAILY_READINGS.items()]
    schema = "id string, content string, pozo string, numero_equipo long, fecha date"
    search.build_index(lake, make_df(spark, schema, rows))
    for top_k in (10, 1):
        hits_df = search.search(
            lake,
            make_df(
                spark, "question_id long, question string", enumerate(EXPECTED_MATCHES)
            ),
            top_k,
        )
        actual = collect_rows(
            hits_df.selectExpr("question", "rank", "coalesce(id, status)")
        )
        for question, expected in EXPECTED_MATCHES.items():
            assert [
                hit for hit_question, _, hit in actual if hit_question == question
            ] == expected[:top_k], question


def test_semantic_search_query_returns_snapshot_documents(spark, samples):
    snapshot_dir = str(samples / "sf0.001")
    hits_df = queries.document_semantic_search(spark, snapshot_dir)
    questions_df = spark.read.parquet(f"{snapshot_dir}/engineer_questions.parquet")
    assert collect_rows(hits_df.select("question_id").distinct()) == collect_rows(
        questions_df, "question_id"
    )
    hit_ids = {
        doc_id
        for (doc_id,) in collect_rows(hits_df.filter("status = 'answered'"), "id")
    }
    assert hit_ids and hit_ids <= set(
        stated("gold_document_chunks", snapshot_dir)["id"].to_pylist()
    )


def test_each_block_emits_only_top_k_documents_per_question(spark, lake, monkeypatch):
    rows = [
        (
            f"d{n:02}",
            f"2022-03-08 00:00 | temperatura: {n // 4}.0",
            str(n),
            1,
            date(2022, 3, 8),
        )
        for n in range(40)
    ]
    schema = "id string, content string, pozo string, numero_equipo long, fecha date"
    search.build_index(lake, make_df(spark, schema, rows))
    questions = [
        (question_id, "Days of run 1 with temperature above 0")
        for question_id in range(25)
    ]
    original_finalists = search._finalists
    candidate_counts = []

    def spy_finalists(*args):
        candidate_counts.append((candidates_df := original_finalists(*args)).count())
        return candidates_df

    monkeypatch.setattr(search, "BLOCK_ROWS", 20)
    monkeypatch.setattr(search, "_finalists", spy_finalists)
    hits_df = search.search(
        lake, make_df(spark, "question_id long, question string", questions), top=5
    )
    top_hits = list(enumerate(["d36", "d37", "d38", "d39", "d32"], 1))
    assert collect_rows(hits_df, "question_id", "rank", "id") == [
        (question_id, *hit) for question_id, _ in questions for hit in top_hits
    ]
    assert candidate_counts == [len(questions) * 2 * 5]
