"""Pseudonymize personal data (PII) with surrogates that are consistent across a corpus.

An entity's initial surrogate depends only on the key and the entity, so any task can compute it.
Spark then checks all surrogates for collisions with each other and with real values, and
regenerates those that collide. It also matches names detected anywhere in the corpus against
ambiguous words in every text. Only these corrections are joined back to the documents. Extracted
values are never stored or shuffled in plaintext: they are represented by keyed digests.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.llm.entities import find_mentions
from lagbook.llm.formats import ValueFormat, widen_format
from lagbook.llm.joins import join_decisions, row_key, unique_column_name
from lagbook.llm.names import NAME_PART_SEPARATOR
from lagbook.llm.surrogates import (
    PERMUTED_KINDS,
    SurrogateGenerator,
    match_original_format,
)
from lagbook.llm.texts import map_text
from lagbook.operators.skew import skew_aware_join
from lagbook.sources.workspace import materialize

_CANDIDATE_FIELDS = "entity binary, kind string, surrogate string, claim binary, format binary, capacity bigint"
_INITIAL_CANDIDATES_SCHEMA = (
    f"array<struct<{_CANDIDATE_FIELDS}, takes_room boolean, alias binary>>"
)
_NAME_PAIRS_SCHEMA = "array<struct<pair binary, kind string, entities array<binary>>>"
_FINDINGS_SCHEMA = (
    f"struct<bids {_INITIAL_CANDIDATES_SCHEMA}, pairs {_NAME_PAIRS_SCHEMA}>"
)
_REWRITE_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)
_MAX_PASSES = 64
_MAX_DRAWS_PER_PASS = 1 << 14
_MAX_COUNT = 2**63 - 1


def replace_personal_data(
    documents: DataFrame, key: bytes, spans_column: str | None = None
) -> DataFrame:
    """Replace names, addresses, birthdays, numbers and secrets in ``text`` with surrogates.

    Each entity gets the same surrogate everywhere, formatted to match each mention, and a full name
    detected in one text is replaced in all texts. Distinct entities of the same kind get distinct
    surrogates. No surrogate equals a real value in the corpus, except that common given names and
    days of a year are permuted. A surrogate gains an extra digit, letter or syllable only when its
    format is exhausted. ``spans_column`` names a column to add or overwrite with each surrogate's
    ``kind``, ``start`` and ``end``, measured in code points of the rewritten text.

    All rows and other columns are preserved. Null text stays null, text without personal data is
    unchanged, and empty input returns an empty DataFrame.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    surrogates = SurrogateGenerator(key)
    findings_col = map_text(
        partial(_detect_entities, surrogates), _FINDINGS_SCHEMA, "text"
    ).alias("found")
    findings = materialize(
        documents.select(row_key().alias("row"), findings_col), "findings"
    )

    corrections_col = unique_column_name(documents, "corrections")
    rewrite_col = unique_column_name(documents, "rewrite")
    corrected = _with_corrections(documents, findings, surrogates, corrections_col)
    result = corrected.withColumn(
        rewrite_col,
        map_text(
            partial(_rewrite_text, surrogates), _REWRITE_SCHEMA, "text", corrections_col
        ),
    ).withColumn("text", F.coalesce(F.col(rewrite_col)["text"], "text"))
    if spans_column:
        result = result.withColumn(spans_column, F.col(rewrite_col)["spans"])
    return result.drop(corrections_col, rewrite_col)


def _generate_candidate(
    surrogates: SurrogateGenerator, attempt: int, like: str, kind: str, entity: bytes
) -> tuple:
    """Generate a candidate surrogate for an entity, with its collision key (``claim``)."""
    surrogate = surrogates.draw(kind, like, entity, attempt)
    namespace = f"exchanged_{kind}" if kind in PERMUTED_KINDS else kind
    value_format = ValueFormat.of(kind, like)
    digests = surrogates.identity(namespace, surrogate), surrogates.identity(
        "format", value_format.name
    )
    return entity, kind, surrogate, *digests, min(value_format.capacity, _MAX_COUNT)


def _detect_entities(
    surrogates: SurrogateGenerator, text: str
) -> tuple[list[tuple], list[tuple]]:
    """Return a candidate surrogate per entity, and name pairs (with a null kind if ambiguous).

    A gendered name has an ``alias``, the digest of the same name with unspecified gender.
    ``takes_room`` marks real values that could also be generated, and so use up format capacity.
    """
    candidates, pairs = [], []

    def record_pair(first: str, second: str, *name_info) -> None:
        pairs.append(
            (_hash_name_pair(surrogates, first, second), *(name_info or (None, None)))
        )

    mentions = find_mentions(text, record_pair)
    for kind, value in dict.fromkeys(
        (mention.kind, mention.value) for mention in mentions
    ):
        is_gendered = kind in ("female_name", "male_name")
        alias = surrogates.identity("neutral_name", value) if is_gendered else None
        candidate = _generate_candidate(
            surrogates, 0, value, kind, surrogates.identity(kind, value)
        )
        candidates.append((*candidate, ValueFormat.of(kind, value).holds(value), alias))
    for left, right in pairwise(
        mention for mention in mentions if mention.kind.endswith("name")
    ):
        is_adjacent = NAME_PART_SEPARATOR.fullmatch(text, left.end, right.start)
        if is_adjacent and right.kind in ("family_name", "given_name"):
            entities = [
                surrogates.identity(part.kind, part.value) for part in (left, right)
            ]
            record_pair(
                text[left.start : left.end],
                text[right.start : right.end],
                left.kind,
                entities,
            )
    return candidates, pairs


def _hash_name_pair(surrogates: SurrogateGenerator, first: str, second: str) -> bytes:
    return surrogates.identity("pair", f"{first} {second}".lower())


def _generate_retry_candidates(
    surrogates: SurrogateGenerator,
    attempts: range,
    like: str,
    kind: str,
    entity: bytes,
    is_full: bool,
) -> list[tuple]:
    like = widen_format(kind, like) if is_full else like
    return [
        _generate_candidate(surrogates, attempt, like, kind, entity)
        for attempt in attempts
    ]


def _resolve_collisions(
    candidates: DataFrame, surrogates: SurrogateGenerator
) -> DataFrame:
    """Return the final surrogate for each entity whose initial candidate is rejected.

    A candidate is rejected if it matches a real value or an already assigned surrogate. Within a
    pass, the lowest entity digest wins a collision. The number of attempts doubles on each pass so
    that rejected entities can find the last unused values.
    """
    reserved = candidates.selectExpr(
        "entity AS claim", "if(takes_room, format, NULL) AS format"
    )
    candidates = candidates.drop("takes_room")
    attempts = range(1)
    reassigned = candidates.limit(0)
    for pass_index in range(_MAX_PASSES):
        conflicts = reserved.join(candidates, "claim", "left_semi").select(
            "claim", F.lit(b"")
        )
        claims = candidates.select("claim", "entity").union(conflicts)
        winners = claims.groupBy("claim").agg(F.min("entity").alias("winner"))
        resolved = materialize(skew_aware_join(candidates, winners, "claim"), "bids")
        accepted = resolved.filter("entity = winner").drop("winner")
        rejected = resolved.filter("entity != winner")
        if pass_index:
            reassigned = reassigned.unionByName(accepted)
        if rejected.isEmpty():
            return reassigned.select("entity", "surrogate")
        reserved = reserved.union(accepted.select("claim", "format"))
        attempts = range(
            attempts.stop, attempts.stop + min(2 * len(attempts), _MAX_DRAWS_PER_PASS)
        )
        candidates = _select_next_candidates(
            rejected,
            reserved,
            partial(_generate_retry_candidates, surrogates, attempts),
        )
    raise RuntimeError(f"some entities found no free surrogate in {_MAX_PASSES} passes")


def _select_next_candidates(
    rejected: DataFrame, reserved: DataFrame, generate: Callable
) -> DataFrame:
    """Select one retry candidate per rejected entity, preferring the first unreserved one."""
    with_counts = skew_aware_join(
        rejected, reserved.groupBy("format").count(), "format", "left"
    )
    is_full = F.zeroifnull("count") >= F.col("capacity")
    retries = map_text(
        generate,
        f"array<struct<{_CANDIDATE_FIELDS}>>",
        "surrogate",
        "kind",
        "entity",
        is_full,
    )
    candidates = with_counts.select(F.posexplode(retries).alias("turn", "bid"))
    checked = candidates.join(
        reserved.select("claim"), F.col("bid.claim") == F.col("claim"), "left"
    )
    best = F.min_by("bid", F.struct(F.col("claim").isNotNull(), "turn")).alias("bid")
    return materialize(checked.groupBy("bid.entity").agg(best).select("bid.*"), "bids")


def _build_corrections(
    entities: DataFrame, surrogates: SurrogateGenerator
) -> DataFrame:
    """Return reassigned surrogates, plus those that neutral names inherit from gendered mentions.

    This keeps "Dr." in one document and "Mrs." in another mapped to the same person. A name used
    for both women and men in the corpus is ambiguous and keeps its neutral surrogate.
    """
    reassigned = _resolve_collisions(entities.drop("alias"), surrogates)
    inherited = (
        entities.filter(F.col("alias").isNotNull())
        .join(reassigned.toDF("entity", "redrawn"), "entity", "left")
        .groupBy("alias")
        .agg(
            F.min(F.coalesce("redrawn", "surrogate")).alias("surrogate"),
            F.count("*").alias("n"),
        )
        .filter("n = 1")
        .select(F.col("alias").alias("entity"), "surrogate")
    )
    return reassigned.join(inherited, "entity", "left_anti").union(inherited)


def _with_corrections(
    documents: DataFrame,
    findings: DataFrame,
    surrogates: SurrogateGenerator,
    output_col: str,
) -> DataFrame:
    """Add a column of corpus-level corrections, which is null for nearly all documents.

    Each entry maps a digest to either an entity's corrected surrogate or a word pair's name kind.
    """
    candidates, pairs = (
        findings.select("row", F.inline(f"found.{field}"))
        for field in ("bids", "pairs")
    )
    corrections = _build_corrections(
        materialize(candidates.drop("row").distinct(), "entities"), surrogates
    )
    # If a pair has several kinds, the gendered ones sort before the neutral one.
    known_names = (
        pairs.dropna()
        .groupBy("pair")
        .agg(F.min(F.struct("kind", "entities")).alias("known"))
    )
    ambiguous_pairs = pairs.filter(F.isnull("kind")).select("row", "pair")
    matched_pairs = materialize(
        skew_aware_join(ambiguous_pairs, known_names, "pair"), "persons"
    )
    matched_entities = matched_pairs.select("row", F.explode("known.entities"))
    row_entities = candidates.select("row", "entity").union(matched_entities)
    row_corrections = row_entities.join(corrections, "entity").select(
        "row", "entity", "surrogate"
    )
    row_corrections = row_corrections.union(
        matched_pairs.select("row", "pair", "known.kind")
    ).distinct()
    row_col = unique_column_name(documents, "corrected_row")
    by_row = row_corrections.toDF("row", "digest", "value").groupBy("row")
    correction_lists = by_row.agg(F.collect_list(F.struct("digest", "value"))).toDF(
        row_col, output_col
    )
    list_bytes = F.octet_length(F.to_json(output_col))
    return join_decisions(
        documents, [row_key()], correction_lists, "left", list_bytes
    ).drop(row_col)


def _rewrite_text(
    surrogates: SurrogateGenerator, text: str, corrections: list[dict] | None
) -> tuple:
    """Return the rewritten text (``None`` if nothing was replaced) and its surrogate spans."""
    lookup = {entry["digest"]: entry["value"] for entry in corrections or ()}
    parts, spans, read_pos, write_pos = [], [], 0, 0
    mentions = find_mentions(
        text, lambda *words: lookup.get(_hash_name_pair(surrogates, *words))
    )
    for start, end, kind, value in mentions:
        entity = surrogates.identity(kind, value)
        if entity not in lookup:
            lookup[entity] = surrogates.draw(kind, value, entity)
        replacement = match_original_format(text[start:end], kind, lookup[entity])
        parts += text[read_pos:start], replacement
        write_pos += start - read_pos + len(replacement)
        spans.append((kind, write_pos - len(replacement), write_pos))
        read_pos = end
    return "".join(parts) + text[read_pos:] if parts else None, spans
