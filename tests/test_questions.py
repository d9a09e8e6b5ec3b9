"""All questions, model responses and graph replies in these tests are synthetic."""

import json
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import coalesce, col, xxhash64

from ledgersift import statements
from ledgersift.ledger import Ledger
from ledgersift.operators.frames import literal_frame
from ledgersift.questions import (
    answers,
    graph_lookups,
    queries,
    replies,
    routing,
    translation,
)
from ledgersift.questions.guarded_sql import ReadOnlyViews
from ledgersift.questions.standard import NUMBER_SLOT, STANDARD_QUESTIONS
from ledgersift.session import settings
from ledgersift.sources.warehouse import LAYERS
from tests.bank import account, customer, frame, make_ledger, txn
from tests.support import duck, collect_as_map, measure_shuffle, tuples, values


def response(content):
    return json.dumps(
        {
            "choices": [
                {"message": {"content": content}},
                "a later choice of another shape",
            ]
        }
    )


def make_logged_call(target="sql", query="SELECT 1", **fields):
    return {
        "http_status": 200,
        "response": response(json.dumps({"target": target, "query": query})),
        **fields,
    }


def route_calls(spark, calls):
    log_rows = [
        {"request_id": request_id, **row} for request_id, row in enumerate(calls)
    ]
    return routing.parse_routed_responses(frame(spark, "question_log", log_rows * 2))


def values_in_request_order(df, column):
    return [value for _, value in tuples(df, "request_id", column)]


@pytest.fixture(scope="module")
def views(spark):
    return ReadOnlyViews(spark, {"numbers": spark.range(30)})


def test_error_code_reports_first_failed_check(spark):
    valid_body = make_logged_call()["response"]
    calls_by_error = {
        "http_error": [
            make_logged_call(http_status=None),
            make_logged_call(http_status=400),
        ],
        "no_content": [
            make_logged_call(response=text)
            for text in (
                None,
                valid_body[:-1],
                valid_body + "x",
                "{}",
                response({"a": 1}),
            )
        ],
        "bad_content": [
            make_logged_call(response=response(text))
            for text in ("", "Sorry", "[{}]", '{"target":"sql"')
        ],
    }
    parsed_df = route_calls(
        spark, [row for rows in calls_by_error.values() for row in rows]
    )
    assert values_in_request_order(parsed_df, "error") == [
        error for error, rows in calls_by_error.items() for _ in rows
    ]
    assert set(tuples(parsed_df, "target", "query", "explanation", "route")) == {
        (None,) * 4
    }


def test_fields_are_fully_decoded_and_routing_is_case_insensitive(spark):
    text = 'a \\n b \n "é" 🙂 '
    parsed_df = route_calls(
        spark,
        [
            make_logged_call("CYPHER", text),
            make_logged_call(" sql", None),
            make_logged_call(None),
        ],
    )
    assert tuples(
        parsed_df, "request_id", "target", "query", "explanation", "route"
    ) == [
        (0, "CYPHER", text, "", "cypher"),
        (1, " sql", "", "", "unknown"),
        (2, "", "SELECT 1", "", "unknown"),
    ]


def test_request_payloads_round_trip_text(spark):
    text = 'q"\\n\x00\x1b\n\u2028é🙂' * 500
    payloads_df = routing.build_request_payloads(
        route_calls(
            spark, [make_logged_call("cypher", "", question=text), make_logged_call()]
        ),
        "Be brief.",
    )
    assert {
        kind: json.loads(body) for kind, body in tuples(payloads_df, "kind", "payload")
    } == {
        "chat": {
            "messages": [
                {"role": "system", "content": "Be brief."},
                {"role": "user", "content": text},
            ],
            "temperature": 0.1,
            "max_tokens": 1000,
            "response_format": {"type": "json_object"},
        },
        "graph": {"statements": [{"statement": ""}]},
    }


def test_flattened_graph_results_preserve_number_formatting(spark):
    long_text = '\\"1' * 20_000
    cells = {text: text for text in ("1.50", "12345678.9", "1e3", "-0", "true")}
    cells |= {
        "null": None,
        '"caf\\u00e9 1.0"': "café 1.0",
        f'"{long_text}"': '"1' * 20_000,
    }
    cells |= {
        '[1.10, "a 2", []]': '[1.10,"a 2",[]]',
        '{"z": 1E-2, "a": null}': '{"z":1E-2,"a":null}',
    }
    data = ",".join(f'{{"row":[{cell},"beyond"]}}' for cell in cells) + ',{"row":[]}'
    valid_body = f'{{"results":[{{"columns":[],"data":[]}},{{"columns":["n 1"],"data":[{data}]}}]}}'
    invalid_bodies = [valid_body[:-1], valid_body.replace("1.50", "01"), None]
    responses = [
        (200, valid_body),
        (500, valid_body),
        (None, valid_body),
        *((200, text) for text in invalid_bodies),
    ]
    log_rows = [
        {"request_id": n, "http_status": status, "response": text}
        for n, (status, text) in enumerate(responses)
    ]
    assert tuples(
        replies.flatten_graph_results(frame(spark, "graph_replies", log_rows * 2))
    ) == [
        (0, 1, row_index, 0, "n 1", value)
        for row_index, value in enumerate([*cells.values(), None])
    ]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT id, id FROM numbers;",
        "SELECT ';' FROM numbers; -- done;",
        "-- drop it\nSELECT 'delete; ${env:HOME}' FROM numbers /* insert */",
        "WITH n AS (SELECT * FROM numbers) SELECT * FROM n WHERE id > (SELECT avg(id) FROM numbers)",
        "SELECT * FROM VALUES (1), (2) UNION SELECT 3",
    ],
)
def test_read_only_queries_are_allowed(views, sql):
    views.check(sql)


@pytest.mark.parametrize(
    "sql",
    [
        "",
        "DROP VIEW numbers",
        "SET mode = 1",
        "SELECT 1; DROP VIEW numbers",
        "SELECT 1) UNION (SELECT 2",
        "SELECT id FROM numbers; /* once more */ ;",
        "SELECT max(id) FROM range(9000000000000000000)",
        "WITH n AS (SELECT 1) INSERT INTO numbers SELECT * FROM n",
        "FROM numbers INSERT OVERWRITE DIRECTORY 'copy' USING parquet SELECT id",
        "EXECUTE IMMEDIATE 'DROP VIEW numbers'",
        "SELECT unknown FROM numbers",
        "SELECT TRANSFORM(id) USING 'cat' FROM numbers",
        "SELECT (SELECT java_method('java.lang.System', 'nanoTime'))",
        "SELECT try_reflect('java.lang.System', 'nanoTime')",
    ],
)
def test_unsafe_or_invalid_sql_is_rejected(views, sql):
    assert not views.allows(sql)


def test_query_validation_does_not_invoke_java_methods(spark, views):
    assert not views.allows(
        "SELECT * FROM VALUES (reflect('java.lang.System', 'setProperty', 'escaped', 'yes'))"
    )
    assert (
        spark.sql(
            "SELECT reflect('java.lang.System', 'getProperty', 'escaped')"
        ).first()[0]
        == "null"
    )


def test_tables_and_files_outside_allowlist_are_rejected(spark, views, tmp_path):
    spark.range(1).write.saveAsTable("private_table", path=str(tmp_path))
    assert not views.allows(
        "SELECT * FROM numbers WHERE id IN (SELECT id FROM private_table)"
    )
    assert not views.allows(f"SELECT * FROM parquet.`{tmp_path}`")


def test_failed_request_does_not_abort_other_requests(spark, views):
    query_texts = [
        "SELECT id FROM numbers ORDER BY id DESC",
        "SELECT 1 / id FROM numbers",
        "SELECT 1 WHERE false",
        "DROP VIEW numbers",
    ]
    calls = [
        *(make_logged_call(query=text) for text in query_texts),
        make_logged_call("cypher"),
        make_logged_call("chart"),
        make_logged_call(http_status=500),
    ]
    answers_df = answers.answer_logged_questions(
        route_calls(spark, calls), views, shown=2
    )
    assert tuples(
        answers_df, "request_id", "outcome", "result_rows", "shown_rows", "rows"
    ) == [
        (0, "answered", 30, 2, [["29"], ["28"]]),
        (1, "failed", None, None, None),
        (2, "answered", 0, 0, []),
        (3, "rejected", None, None, None),
        (4, "graph", None, None, None),
        (5, "unknown_target", None, None, None),
        (6, "no_answer", None, None, None),
    ]


def test_error_beyond_display_limit_fails_request(spark, views):
    log_df = route_calls(
        spark, [make_logged_call(query="SELECT 1 / (29 - id) FROM numbers")]
    )
    assert values_in_request_order(
        answers.answer_logged_questions(log_df, views, shown=1), "outcome"
    ) == ["failed"]


def test_request_fails_on_timeout(spark, views):
    log_df = route_calls(
        spark,
        [
            make_logged_call(
                query="SELECT a.id, count(DISTINCT b.id) FROM numbers a, numbers b GROUP BY 1"
            )
        ],
    )
    assert values_in_request_order(
        answers.answer_logged_questions(log_df, views, time_limit=timedelta(0)),
        "outcome",
    ) == ["failed"]


def test_only_first_choice_is_parsed(spark):
    body = make_logged_call()["response"].replace(
        '"a later choice of another shape"', '{"a": 1, "a": 2}'
    )
    string_choice_body = json.dumps(
        {"choices": [json.dumps(json.loads(body)["choices"][0])]}
    )
    assert values_in_request_order(
        route_calls(
            spark,
            [
                make_logged_call(response=body),
                make_logged_call(response=string_choice_body),
            ],
        ),
        "error",
    ) == [None, "no_content"]


def test_logged_sql_row_counts_match_duckdb(spark, small):
    log_df = queries.parse_routed_responses(spark, small)
    answers_df = queries.answer_logged_questions(spark, small).join(
        log_df, "request_id"
    )
    results = tuples(
        answers_df.filter("outcome = 'answered'")
        .select("query", "result_rows", "shown_rows")
        .distinct()
    )
    assert len(results) >= 10
    for sql, row_count, shown_count in results:
        assert row_count == len(
            duck(small)
            .sql(statements.expand(sql.rstrip(";").replace(" from ", " FROM ")))
            .fetchall()
        )
        assert shown_count == min(row_count, 20)


def spelt_out(shape):
    """Return the Cypher template for a prepared query, with a `%s` placeholder for each literal."""
    text = f"{shape.head} RETURN {', '.join(shape.returns)} {shape.order}"
    return re.sub(r"\?|#2?", "%s", text).replace("$", "")


def test_full_graph_queries_support_custom_variables_aliases_and_limits(spark):
    accounts = [account(name, name) for name in "abcd"]
    customers = [
        customer(name, country="FRA" if name == "d" else "GBR") for name in "abcd"
    ]
    edges = ["ab", "ab", "ab", "bc", "bc", "ca", "db", "ba"]
    ledger = make_ledger(
        spark,
        [txn(src, to=dst) for src, dst in edges],
        accounts=accounts,
        customers=customers,
    )
    payees, _, _, cycles, hubs, pairs, flows = map(
        spelt_out, graph_lookups.PREPARED_QUERIES
    )
    aliased_query = "match (x:Account)-[r:TRANSACTED_WITH]->(y:Account)\nwhere r.txn_count>=2 return x.account_id as payer,"
    aliased_query += " y.account_id AS `set it, limit 1`, r.txn_count, r.total_amount order by r.txn_count desc limit 5;"
    expected_by_query = {
        cycles + " LIMIT 2": [["a", "b", "c"], ["b", "c", "a"]],
        hubs % (2, 2) + " LIMIT 5": [["b", "2", "2"]],
        aliased_query: [["a", "b", "3", "30.0"], ["b", "c", "2", "20.0"]],
        flows + " LIMIT 9": [["Name d", "FRA", "d", "b", "Name b", "GBR"]],
        payees % ("'b'", 0) + " LIMIT 1": [["a", "1", "10.0"]],
    }
    no_result_queries = [hubs % (3, 2) + " LIMIT 5", pairs % 1 + " LIMIT 0"]
    unsupported_queries = [
        cycles,
        aliased_query.replace("(y:", "(x:").replace(" y.", " x."),
        aliased_query + " MATCH (n) DELETE n",
        None,
    ]
    requests_df = literal_frame(
        spark,
        enumerate([*expected_by_query, *no_result_queries, *unsupported_queries]),
        "request_id long, query string",
    )
    graph = graph_lookups.GraphTables(
        ledger.graph_account_nodes, ledger.account_owners, ledger.reusable_edges()
    )
    cells = tuples(graph_lookups.run_graph_queries(requests_df, graph))
    rows = [{} for _ in expected_by_query]
    for request_id, *_, value, row_number in (
        cell for cell in cells if cell[1] == "answered"
    ):
        rows[request_id].setdefault(row_number, []).append(value)
    assert rows == [
        dict(enumerate(expected, start=1)) for expected in expected_by_query.values()
    ]
    assert [cell[4] for cell in cells if cell[0] == 2][:3] == [
        "payer",
        "set it, limit 1",
        "r.txn_count",
    ]
    assert [cell[1] for cell in cells[-6:]] == ["no_rows"] * 2 + ["unsupported"] * 4


def test_large_limit_ranks_rows_without_window_function(spark):
    columns = (
        "string(id) AS src",
        "'z' AS dst",
        "id % 7 AS txn_count",
        "1D AS total_amount",
        "0 AS has_flagged_txn",
    )
    edges_df = spark.range(25_000).selectExpr(*columns, "1D AS avg_amount")
    pairs = spelt_out(list(graph_lookups.PREPARED_QUERIES)[5])
    cases = [(0, 999_999_999), (0, 10_000), (3, 20_001), (0, 0)]
    query_texts = [f"{pairs % min_count} LIMIT {limit}" for min_count, limit in cases]
    requests_df = literal_frame(
        spark, enumerate(query_texts), "request_id long, query string"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cells_df = graph_lookups.run_graph_queries(
            requests_df, graph_lookups.GraphTables(None, None, edges_df)
        )
        actual = tuples(
            cells_df.filter("column_index = 0"),
            "request_id",
            "row_number",
            "cell_value",
        )
    ranked_ids = sorted(range(25_000), key=lambda n: (-(n % 7), str(n)))
    assert actual == [
        (request_id, rank, str(n))
        for request_id, (min_count, limit) in enumerate(cases)
        for rank, n in enumerate(ranked_ids[:limit], start=1)
        if n % 7 >= min_count
    ]
    assert "Window" not in cells_df._jdf.queryExecution().optimizedPlan().toString()


def test_pending_graph_requests_are_answered_unless_mutating_or_malformed(spark, small):
    answers_df = (
        queries.answer_graph_requests(spark, small)
        .select("request_id", "outcome")
        .distinct()
    )
    pending_df = Ledger.open(spark, small).source("graph_requests")
    outcomes = tuples(answers_df.join(pending_df, "request_id"), "outcome", "statement")
    supported = [
        re.sub("`.*?`", "", text)
        for outcome, text in outcomes
        if outcome != "unsupported"
    ]
    assert len(supported) > 0.85 * len(outcomes)
    assert not [
        text
        for text in supported
        if re.search(r"(?i)\b(SET|DELETE|MERGE|REMOVE)\b|_WITH\*", text)
    ]


def test_prepared_graph_lookups(spark):
    ledger = make_ledger(
        spark,
        [
            txn(src, to=dst, is_flagged=src == "a")
            for src, dst in ["ab", "ab", "bc", "cc", "ac"]
        ],
    )
    payees, payers, upstream = map(spelt_out, list(graph_lookups.PREPARED_QUERIES)[:3])
    query_texts = [
        payees % ("'a'", 1),
        payers.replace(" RETURN", "\n  RETURN") % ('"c"', 1),
        upstream % "'c'" + ";",
    ]
    query_texts += [payees % ("'a'", 2), "MATCH (n) DETACH DELETE n"]
    graph = graph_lookups.GraphTables(
        ledger.graph_account_nodes, ledger.account_owners, ledger.graph_transfer_edges
    )
    cells_df = graph_lookups.run_graph_queries(
        route_calls(spark, [make_logged_call("cypher", text) for text in query_texts]),
        graph,
    )
    rows = {}
    for request_id, outcome, row_key, _, _, value, _ in tuples(cells_df):
        rows.setdefault((request_id, row_key), [outcome]).append(value)
    assert rows == {
        (0, "b"): ["answered", "b", "2", "10.0"],
        (1, "a"): ["answered", "Name owner-a", "true", '["a"]'],
        (1, "b"): ["answered", "Name owner-b", "false", '["b"]'],
        (1, "c"): ["answered", "Name owner-c", "false", '["c"]'],
        (2, "a"): ["answered", "a", "2", "0.0"],
        (2, "b"): ["answered", "b", "1", "0.0"],
        (3, None): ["no_rows", None],
        (4, None): ["unsupported", None],
    }


def test_translation_substitutes_ids_and_rejects_writes(spark, views):
    logged_id, new_id = (f"{digit * 8}-0000-4000-8000-{digit * 12}" for digit in "1a")
    calls = [
        make_logged_call(
            "cypher",
            f"MATCH (a {{id: '{logged_id}', note: 'set'}}) RETURN a",
            question=f"Hello, show {logged_id}",
        ),
        make_logged_call(
            "cypher",
            f"MATCH (a {{id: '{logged_id}', note: 'set'}}) RETURN a",
            question=f"show {logged_id}, thanks",
        ),
        make_logged_call("cypher", "MATCH (a) DELETE a", question="wipe the graph"),
        make_logged_call("sql", "DROP VIEW numbers", question="wipe the numbers"),
    ]
    questions = [
        f"SHOW {new_id}?",
        "wipe the graph",
        "please wipe the numbers",
        "show",
        "",
        None,
    ]
    questions_df = frame(
        spark,
        "question_log",
        [{"request_id": n, "question": text} for n, text in enumerate(questions)],
    )
    translated_df = translation.translate_questions(
        questions_df, translation.learn_phrasebook(route_calls(spark, calls), views)
    )
    assert [
        row[1:] for row in tuples(translated_df, "request_id", "outcome", "query")
    ] == [
        ("translated", f"MATCH (a {{id: '{new_id}', note: 'set'}}) RETURN a"),
        *[("refused", None)] * 2,
        *[("unknown", None)] * 3,
    ]


def test_unseen_phrasings_are_translated_only_if_all_tokens_match(spark, views):
    logged_id, new_id = (f"{digit * 8}-0000-4000-8000-{digit * 12}" for digit in "1a")
    calls = [
        make_logged_call(
            query=f"SELECT {n}",
            question=f'Dear team: show {n}. It is for the "x{n}" file.',
        )
        for n in range(3)
    ]
    calls.append(make_logged_call(query="SELECT 9", question="list night owls"))
    calls.append(
        make_logged_call(
            query=f"SELECT '{logged_id}'", question=f"who pays {logged_id}"
        )
    )
    expected = {
        'Dear team, list night owls? It is for the "new" file.': "SELECT 9",
        "Which are the top 7 customers by fraud flag rate?": STANDARD_QUESTIONS[
            0
        ].query.replace(NUMBER_SLOT, "7"),
        "Where does money go in a ring?": STANDARD_QUESTIONS[3].query,
    }
    untranslatable = [
        "list night owls but only in GBR",
        "list night owls. Not flagged!",
        'list night owls "GBR"',
    ]
    untranslatable += ["list 5 night owls", f"who pays {logged_id} {new_id}"]
    untranslatable += ["top customers by flag rate", "top -1 customers by flag rate"]
    expected |= dict.fromkeys(untranslatable)
    questions_df = literal_frame(
        spark, enumerate(expected), "request_id long, question string"
    )
    translated_df = translation.translate_questions(
        questions_df, translation.learn_phrasebook(route_calls(spark, calls), views)
    )
    assert values_in_request_order(translated_df, "query") == list(expected.values())


def test_standard_questions_map_to_executable_queries(spark):
    gold_views = ReadOnlyViews(spark, Ledger.blank(spark).tables(LAYERS["gold"]))
    assert all(
        gold_views.allows(q.query.replace(NUMBER_SLOT, "5"))
        for q in STANDARD_QUESTIONS
        if q.target == "sql"
    )
    cypher_df = literal_frame(
        spark,
        [(q.query,) for q in STANDARD_QUESTIONS if q.target == "cypher"],
        "query string",
    )
    first_match = coalesce(
        *(template.match(col("query")) for template in graph_lookups.PREPARED_QUERIES)
    )
    assert cypher_df.filter(first_match.isNull()).isEmpty()


def test_translation_matches_model_on_held_out_questions(spark, medium):
    ledger = Ledger.open(spark, medium)
    log_df = routing.parse_routed_responses(ledger.source("question_log"))
    is_held_out = xxhash64("request_id") > 0
    gold_views = ReadOnlyViews(spark, ledger.tables(LAYERS["gold"]))
    phrasebook = translation.learn_phrasebook(log_df.filter(~is_held_out), gold_views)
    held_out_df = log_df.filter(
        is_held_out & col("route").isin(*routing.ROUTES) & (col("query") != "")
    )
    expected = collect_as_map(held_out_df, "request_id", "query")
    translated = tuples(
        translation.translate_questions(held_out_df, phrasebook).dropna(),
        "request_id",
        "query",
    )
    assert len(translated) > 0.85 * len(expected)
    assert sum(
        query == expected[request_id] for request_id, query in translated
    ) > 0.99 * len(translated)


def test_every_logged_request_gets_an_outcome(spark, tiny):
    log_df = queries.parse_routed_responses(spark, tiny)
    assert values(queries.translate_questions(spark, tiny), "request_id") == values(
        log_df, "request_id"
    )
    answered_ids = set(
        values(queries.run_generated_graph_queries(spark, tiny), "request_id")
    )
    assert answered_ids == set(values(log_df.filter("route = 'cypher'"), "request_id"))


def test_long_question_is_not_shuffled_once_per_token(spark, views, without_broadcast):
    # The questions are synthetic test data.
    phrasebook = translation.learn_phrasebook(
        route_calls(spark, [make_logged_call(query="SELECT 9", question="night owls")]),
        views,
    )
    questions = [
        "night owls",
        "night owls " + " ".join(f"word{n}" for n in range(2000)),
    ]
    questions_df = literal_frame(
        spark, enumerate(questions), "request_id long, question string"
    )
    translated_df = translation.translate_questions(questions_df, phrasebook)
    assert measure_shuffle(translated_df).bytes < 1e6
    assert values_in_request_order(translated_df, "query") == ["SELECT 9", None]
