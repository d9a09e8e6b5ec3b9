"""Translate questions into queries using templates learned from logged LLM responses.

Analysts repeat a small set of questions, varying the greetings, notes and account IDs. A phrasebook of
query templates learned from the log handles these without calling the model. Matching favours precision
over recall: a question with any unmatched token is left for the model.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    format_string,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from ledgersift.operators.cleaning import top_n_per_key
from ledgersift.operators.frames import literal_frame, union_by_name
from ledgersift.operators.joins import lookup, salted_join
from ledgersift.questions.answers import map_distinct_queries
from ledgersift.questions.guarded_sql import ReadOnlyViews
from ledgersift.questions.routing import ROUTES
from ledgersift.questions.standard import NUMBER_SLOT, STANDARD_QUESTIONS
from ledgersift.sources.scratch import materialize

_UUID_PATTERN = r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b"
_ID_TOKEN = "_id_"
_ID_SLOT = "<id>"
_WORD = r"-?\d++(?:[.,]\d++)*+\b|[\p{L}\p{N}_']++|[\p{Sm}\p{Sc}]"
_CLAUSE_END = r"[\t\r\n?!]|[.,:](?=\s|\z)"
_QUOTED_OR_PATH = r'"[^"]*+"|\b\w:\\\S*+'

_GRAPH_STRING_OR_COMMENT = (
    r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|`[^`]*+`|//[^\n]*+|/\*.*?\*/"""
)
_GRAPH_WRITE = (
    r"(?i)\b(CREATE|MERGE|SET|REMOVE|DELETE|DROP|CALL|LOAD|FOREACH|INSERT)\b|;\s*\S"
)
_ENTRY_SCHEMA = "target string, query string, cues array<string>, optional array<string>, examples long, is_safe boolean"


class Phrasebook(NamedTuple):
    """Query templates (`entries`, one row each) and the filler clauses (`asides`) to ignore when matching."""

    entries: DataFrame
    asides: DataFrame


def learn_phrasebook(
    responses: DataFrame,
    views: ReadOnlyViews,
    min_keyword_ratio: float = 0.8,
    min_filler_templates: int = 3,
) -> Phrasebook:
    """Build a phrasebook from `STANDARD_QUESTIONS` and the output of `parse_routed_responses`.

    A template is a query with the question's ID replaced by a placeholder. A filler clause, such as a
    greeting, is one seen with at least `min_filler_templates` distinct templates. A template's required
    keywords (`cues`) are the tokens found outside filler clauses in at least `min_keyword_ratio` of its
    questions. Templates that write data or are invalid are kept and marked unsafe, so that matching
    questions are refused.
    """
    entity_id = coalesce(get(_ids(), 0), lit(_ID_SLOT))
    template = struct(
        col("route").alias("target"),
        replace("query", entity_id, lit(_ID_SLOT)).alias("query"),
    )
    answered = responses.filter(col("route").isin(*ROUTES) & (col("query") != ""))
    examples = materialize(
        answered.select("request_id", template.alias("template"), "question")
    )
    template_clauses = (
        examples.select("template", explode(_split_clauses()).alias("clause"))
        .select("template", _normalize_clause())
        .distinct()
    )
    filler_clauses = materialize(
        template_clauses.groupBy("aside")
        .count()
        .filter(col("count") >= min_filler_templates)
        .select("aside")
    )

    examples = materialize(_tokenize_questions(examples, filler_clauses)).filter(
        size("words") > 0
    )
    example_counts = examples.groupBy("template").agg(count("*").alias("examples"))
    keywords = materialize(
        examples.select("template", posexplode("words").alias("place", "word"))
        .groupBy("template", "word")
        .agg(count("*").alias("uses"), avg("place").alias("place"))
        .join(example_counts, "template")
        .filter(col("uses") >= min_keyword_ratio * col("examples"))
    )
    templates_per_keyword = keywords.groupBy("word").agg(count("*").alias("templates"))
    entries = (
        lookup(keywords, templates_per_keyword, "word", spread_by="template")
        .groupBy("template.target", "template.query", "examples")
        .agg(
            sort_array(collect_list(struct("place", "word")))
            .getField("word")
            .alias("cues"),
            min_by("word", struct("templates", "word")).alias("rarest_cue"),
        )
    )
    sql_templates = example_counts.select("template.*").filter(col("target") == "sql")
    validation_results = map_distinct_queries(
        sql_templates, lambda query: (views.allows(query),), "is_valid_sql boolean"
    )
    is_read_only_cypher = ~regexp_replace("query", _GRAPH_STRING_OR_COMMENT, " ").rlike(
        _GRAPH_WRITE
    )
    is_safe = when(col("target") == "sql", col("is_valid_sql")).otherwise(
        is_read_only_cypher
    )
    learned_entries = entries.join(validation_results, "query", "left").withColumns(
        {"is_safe": is_safe, "optional": array()}
    )
    standard_entries = [
        (question.target, question.query, *question.words(), 0, True)
        for question in STANDARD_QUESTIONS
    ]
    standard_entries = literal_frame(
        responses.sparkSession, standard_entries, _ENTRY_SCHEMA
    ).withColumn("rarest_cue", get("cues", 0))
    return Phrasebook(
        union_by_name([standard_entries, learned_entries.drop("is_valid_sql")]),
        filler_clauses,
    )


def translate_questions(questions: DataFrame, phrasebook: Phrasebook) -> DataFrame:
    """Translate each (request_id, question) row into a target, a read-only query and an explanation.

    Ignoring filler clauses, a question matches a template if it contains all required keywords and nothing
    else except optional keywords, at most one ID, and a number if the template takes one. Unsafe templates
    match on required keywords alone. The match with the most required keywords is selected. The outcome is
    "translated", "refused" or "unknown"; only translated rows have a target and a query.
    """
    # Templates accept at most one ID, so keeping two is enough to detect extras.
    with_ids = questions.select(
        "request_id", F.slice(_ids(), 1, 2).alias("ids"), "question"
    )
    tokenized = materialize(_tokenize_questions(with_ids, phrasebook.asides))
    # Leave the token array out of the exploded rows, or data size would be quadratic in question length.
    request_tokens = tokenized.select(
        "request_id", explode("words").alias("rarest_cue")
    )
    keyword_matches = salted_join(
        request_tokens,
        _deduplicate_entries(phrasebook.entries),
        "rarest_cue",
        spread_by="request_id",
    )
    keyword_matches = keyword_matches.withColumnRenamed("request_id", "cued_for")
    candidates = tokenized.join(
        keyword_matches, col("request_id").eqNullSafe(col("cued_for")), "left"
    )
    unmatched_tokens = array_join(
        array_except("words", concat("cues", "optional")), " "
    )
    is_fully_matched = when(
        col("query").contains(NUMBER_SLOT), unmatched_tokens.rlike(r"\A\d{1,9}\z")
    )
    is_fully_matched = is_fully_matched.otherwise(unmatched_tokens == "") & (
        size("ids") <= 1
    )
    is_match = (size(array_except("cues", "words")) == 0) & (
        is_fully_matched | ~col("is_safe")
    )
    match_columns = {
        "number": when(is_match & col("is_safe"), unmatched_tokens),
        "is_safe": when(is_match, col("is_safe")),
    }
    evaluated = candidates.withColumns(match_columns).drop("words")
    match_order = [
        col("is_safe").isNull(),
        array_size("cues").desc(),
        desc("examples"),
        "target",
        "query",
    ]
    best_matches = top_n_per_key(evaluated, ["request_id"], match_order)

    is_safe = col("is_safe")
    entity_id = coalesce(get("ids", 0), lit(""))
    explanation_prefix = format_string(
        'Read as the known question "%s"', array_join("cues", " ")
    )
    explanation = (
        when(is_safe, concat(explanation_prefix, lit(".")))
        .when(
            ~is_safe,
            concat(
                explanation_prefix, lit(", which no valid read-only query answers.")
            ),
        )
        .otherwise("No known question matches.")
    )
    rendered_query = replace(
        replace("query", lit(_ID_SLOT), entity_id), lit(NUMBER_SLOT), "number"
    )
    return best_matches.select(
        "request_id",
        when(is_safe, "translated")
        .when(~is_safe, "refused")
        .otherwise("unknown")
        .alias("outcome"),
        when(is_safe, col("target")).alias("target"),
        when(is_safe, rendered_query).alias("query"),
        replace(explanation, lit(_ID_TOKEN), entity_id).alias("explanation"),
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries that match the same questions, keeping the one with the most examples."""
    dedup_key = struct(
        sort_array("cues"), "optional", col("query").contains(NUMBER_SLOT), "is_safe"
    )
    order = [desc("examples"), "target", "query"]
    return top_n_per_key(
        entries.withColumn("wording", dedup_key), ["wording"], order
    ).drop("wording")


def _tokenize_questions(questions: DataFrame, filler_clauses: DataFrame) -> DataFrame:
    """Replace `question` with a `words` array of its distinct tokens in order, skipping `filler_clauses`."""
    other_columns = questions.drop("question").columns
    clauses = questions.select(
        *other_columns, posexplode(_split_clauses()).alias("place", "clause")
    ).select("*", _normalize_clause())
    tagged_clauses = lookup(
        clauses,
        filler_clauses.withColumn("is_aside", lit(True)),
        "aside",
        "left",
        spread_by="request_id",
    )
    content_tokens = when(
        col("is_aside").isNull(), struct("place", _words(col("clause")).alias("words"))
    )
    tokens = array_distinct(
        flatten(sort_array(collect_list(content_tokens)).getField("words"))
    )
    return tagged_clauses.groupBy(other_columns).agg(tokens.alias("words"))


def _ids() -> Column:
    return array_distinct(regexp_extract_all("question", lit(_UUID_PATTERN), 0))


def _split_clauses() -> Column:
    return split(coalesce("question", lit("")), _CLAUSE_END)


def _normalize_clause() -> Column:
    """Normalize `clause` to space-separated tokens, replacing quoted strings and file paths with a placeholder."""
    return array_join(
        _words(regexp_replace("clause", _QUOTED_OR_PATH, " _name_ ")), " "
    ).alias("aside")


def _words(text: Column) -> Column:
    """Tokenize text into lowercase words, numbers and symbols, replacing every UUID with `_ID_TOKEN`."""
    return regexp_extract_all(
        lower(regexp_replace(text, _UUID_PATTERN, _ID_TOKEN)), lit(_WORD), 0
    )
