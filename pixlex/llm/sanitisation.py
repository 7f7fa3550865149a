"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only DataFrame operations.

The protected entities are the personal identifiers (PII) in the corpus. Redacting one is not enough if a nearby term,
such as its owner's name, reveals it. A term's disclosure is the fraction of the entity's information that it conveys,

    PMI(entity; term) / IC(entity) = log(p(entity, term) / (p(entity) p(term))) / -log p(entity),

with probabilities estimated over all documents. A term above the disclosure threshold is generalised to a prefix, or
removed if the prefix also exceeds it. Documents without an identifier are left unchanged and are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from pixlex.llm.identifiers import KINDS, find_identifiers
from pixlex.llm.spans import evaluate_once, find_match_spans, replace, prefix_scan, span
from pixlex.llm.tables import select_id_and_text, text_or_empty
from pixlex.operators.bounds import broadcast_if_small, join_lookup, join_skewed
from pixlex.workspace import materialize

SPAN_KINDS = (*KINDS, "number", "term")
TERM = r"[\p{L}\p{M}\p{N}]++"
REMOVED = "[REMOVED]"


@dataclass(frozen=True)
class DisclosureRule:
    """Settings for detecting and generalising terms that disclose an entity.

    A term and an entity co-occur in a document if they are at most ``window`` terms and identifiers apart. Every such
    pair is scored, however rare. To smooth low counts, each term gets a pseudocount of ``prior_texts`` documents that
    contain the entity at its base rate. With the defaults, a term found nowhere else is flagged at any corpus size.
    """

    max_disclosure: float = 0.9
    window: int = 16
    prior_texts: float = 0.1
    stem_letters: int = 3


def find_personal_data(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` to redact, sorted by start, with ``kind`` and ``replacement``.

    A null or empty text has no spans, and long texts are never truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    return _find_redaction_spans(select_id_and_text(docs), rule).select(
        "row.doc_id", "spans"
    )


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Redact the ``find_personal_data`` spans in ``text``, preserving all rows and columns. A null text stays null."""
    text = col("row.text")
    redacted = when(size("spans") > 0, replace(text, col("spans"))).otherwise(text)
    return (
        _find_redaction_spans(docs, rule)
        .select(col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )


def _find_redaction_spans(docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    text = col("row.text")
    annotated = docs.select(struct("*").alias("row")).withColumn(
        "identifiers", find_identifiers(text)
    )
    pii_docs = materialize(
        annotated.filter("size(identifiers) > 0").withColumn(
            "place", monotonically_increasing_id()
        )
    )

    nearby_terms = materialize(_terms_near_entities(pii_docs, rule))
    risky_pairs = _compute_disclosure_scores(
        nearby_terms, docs.select(text_or_empty()), rule
    ).filter(col("disclosure") > rule.max_disclosure)
    redactions = join_lookup(
        nearby_terms, risky_pairs.select("entity", "form"), ["entity", "form"]
    ).groupBy("place", "term")
    redactions = redactions.agg(
        expr("bool_or(form = term) AS reveals"),
        expr("bool_or(form != term) AS stem_reveals"),
    )
    replacement = (
        when(col("stem_reveals"), REMOVED)
        .otherwise(_generalise_term(col("term"), rule))
        .alias("by")
    )
    redactions = materialize(
        redactions.filter("reveals").select(
            "place", col("term").alias("value"), replacement
        )
    )

    # If a term discloses one of a document's entities, replace every occurrence of it in that document.
    affected_docs = pii_docs.join(
        broadcast_if_small(redactions.select("place").distinct()), "place", "semi"
    )
    terms = affected_docs.select("place", inline(_terms())).join(
        redactions, ["place", "value"]
    )
    term_span = span(col("start"), col("end"), kind=lit("term"), replacement=col("by"))
    term_spans_by_doc = broadcast_if_small(
        terms.groupBy("place").agg(collect_list(term_span).alias("terms"))
    )

    def mask_identifier(s: Column) -> Column:
        return span(
            s["start"],
            s["end"],
            kind=s["kind"],
            replacement=format_string("[%S]", s["kind"]),
        )

    spans = sort_array(
        concat(transform("identifiers", mask_identifier), coalesce("terms", array()))
    )
    docs_with_spans = pii_docs.join(term_spans_by_doc, "place", "left").select(
        "row", spans.alias("spans")
    )
    return docs_with_spans.unionByName(
        annotated.filter("size(identifiers) = 0").select("row", array().alias("spans"))
    )


def _terms() -> Column:
    """Return the spans of a document's terms outside its identifiers, each with a lowercase ``value``."""

    def build_blank_spans(max_ends: Column) -> Column:
        # Identifiers may overlap. Blanking a character twice would shift the offsets of all later terms.
        def blank_identifier(s: Column, i: Column) -> Column:
            start = greatest(s["start"], get(max_ends, i - 1))
            return span(start, s["end"], replacement=repeat(lit(" "), s["end"] - start))

        return F.filter(
            transform("identifiers", blank_identifier), lambda s: s["start"] < s["end"]
        )

    blanked_text = replace(
        col("row.text"),
        evaluate_once(prefix_scan(col("identifiers.end"), greatest), build_blank_spans),
    )
    terms = evaluate_once(blanked_text, lambda text: find_match_spans(text, TERM))
    return transform(terms, lambda term: term.withField("value", lower(term["value"])))


def _terms_near_entities(pii_docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return one row per ``entity`` mention, ``term`` in its window, and ``form`` (the term or its stem)."""
    mentions = pii_docs.select(
        explode(array_distinct("identifiers.entity")).alias("entity")
    )
    entity_counts = mentions.groupBy("entity").agg(count("*").alias("with_entity"))

    def make_token(start: Column, entity: Column, term: Column) -> Column:
        return struct(start.alias("start"), entity.alias("entity"), term.alias("term"))

    def build_windows(tokens: Column) -> Column:
        def get_context(token: Column, i: Column) -> Column:
            window_start = greatest(i - rule.window, lit(0))
            terms = array_distinct(
                array_compact(
                    F.slice(
                        tokens, window_start + 1, i - window_start + rule.window + 1
                    )["term"]
                )
            )
            return when(
                token["entity"].isNotNull(),
                struct(token["entity"].alias("entity"), terms.alias("terms")),
            )

        return array_compact(transform(tokens, get_context))

    null_string = lit(None).cast("string")
    tokens = concat(
        transform(
            "identifiers", lambda s: make_token(s["start"], s["entity"], null_string)
        ),
        transform(_terms(), lambda s: make_token(s["start"], null_string, s["value"])),
    )
    contexts = pii_docs.select(
        "place", evaluate_once(sort_array(tokens), build_windows).alias("windows")
    )
    nearby_terms = join_lookup(
        contexts.select("place", inline_outer("windows")), entity_counts, "entity"
    )
    nearby_terms = nearby_terms.withColumn("term", explode("terms")).drop("terms")
    return nearby_terms.withColumn(
        "form", explode(array("term", _generalise_term(col("term"), rule)))
    )


def _compute_disclosure_scores(
    nearby_terms: DataFrame, texts: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Compute ``disclosure`` per ``entity`` and ``form``. An entity found in every document carries no information."""
    pairs = nearby_terms.groupBy("entity", "with_entity", "form").agg(
        count_distinct("place").alias("together")
    )

    def with_stems(terms: Column) -> Column:
        return concat(
            terms,
            array_distinct(transform(terms, lambda term: _generalise_term(term, rule))),
        )

    forms = evaluate_once(
        array_distinct(regexp_extract_all(lower("text"), lit(TERM), 0)), with_stems
    )
    doc_frequencies = (
        texts.select(explode(forms).alias("form"))
        .groupBy("form")
        .agg(count("*").alias("with_form"))
    )
    pair_stats = join_skewed(materialize(pairs), doc_frequencies, ["form"])
    p_entity = col("with_entity") / lit(texts.count())
    joint_count = col("together") + rule.prior_texts * p_entity
    form_count = greatest("with_form", "together") + rule.prior_texts
    pmi = log(joint_count / form_count / p_entity)
    information_content = -log(p_entity)
    return pair_stats.select(
        "entity", "form", try_divide(pmi, information_content).alias("disclosure")
    )


def _generalise_term(term: Column, rule: DisclosureRule) -> Column:
    return concat(substring(term, 1, rule.stem_letters), lit("*"))
