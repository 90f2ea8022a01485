"""Remove personal data, and the words that would give it away.

Patterns find the protected *entities*: addresses and numbers. Masking those is not enough, since a
rare surname or street beside an address identifies it just as well. Following Sanchez and Batet
(C-sanitized, 2016), the corpus says how much a term t tells about an entity e:

    information of e = log2(N / documents with e)
    disclosed by t   = log2(N * documents with t near e / (documents with e * documents with t))

A term that discloses too large a share of an entity's information is replaced by a more general
one, or removed if that would disclose too much as well. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted
from rulefold.llm.corpus import (
    materialize_step,
    text_key,
    clean_text_column,
    get_unique_column_name,
)
from rulefold.llm.crowds import join_skewed
from rulefold.llm.expressions import (
    SubstringFn,
    with_fast_substring,
    let,
    extract_match_spans,
    extract_matches,
    prefix_scan,
)
from rulefold.operators.relational import fits_broadcast, union_all

TERM_KIND = "term"
REMOVED_MASK = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}]+|\p{N}+"
_SPANS_TYPE = (
    "array<struct<start: int, end: int, kind: string, value: string, mask: string>>"
)


@dataclass(frozen=True)
class EntityKind:
    """A kind of protected entity.

    Attributes:
        name: Its name in spans, and in upper case its mask.
        pattern: A Java expression for its candidates, which are taken from the left.
        sign: A cheap expression that every text with a candidate matches.
        accepts: Whether a candidate is a true one.
        identity: What all spellings of one entity have in common.
    """

    name: str
    pattern: str
    sign: str = ""
    accepts: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_worth(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    worths = F.transform(F.reverse(extract_matches(value, "[0-9]")), luhn_worth)
    checksum = F.aggregate(worths, F.lit(0), lambda a, b: a + b)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The look-behinds and possessive repeats change no match. They keep a very long run of letters or
# digits from costing quadratic time or overflowing the stack.
CONTACT_DETAILS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _is_ip_address,
    ),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9][0-9 -]{12}",
        _is_card_number,
        _extract_digits,
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


def first_letters(term: Column) -> Column:
    """Generalise a term to its start, as a postcode is to its district; null if it is too short."""
    return F.when(F.length(term) > 3, F.concat(F.left(term, F.lit(2)), F.lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how strictly.

    Attributes:
        kinds: The protected entities.
        max_disclosure: A term must disclose less than this share of an entity's information.
        window: A term is near an entity if it is among so many before or after it, with no other
            entity in between.
        min_texts: In how many different texts a term must be near an entity for that to count.
            With 1, a word that no other document has is masked too, as it leads straight there.
        generalise: The broader form of a lower-case term, or null; a taxonomy can go here.
    """

    kinds: Sequence[EntityKind] = CONTACT_DETAILS
    max_disclosure: float = 0.9
    window: int = 10
    min_texts: int = 1
    generalise: Callable[[Column], Column] = first_letters


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    spans_column: str | None = None,
) -> DataFrame:
    """All rows and columns of ``docs``, with entities and the terms that disclose them masked.

    A term is masked throughout each text in which it stands near an entity that it discloses, so a
    text without entities stays exactly as it is, null and empty ones too. Spans that overlap go
    under the mask of the first. Repeated rows all stay and all count; no rows give no rows.

    ``spans_column``, replacing any column of that name, lists the ``kind``, ``start`` and ``end``
    of what was masked, in code points of the old text, by kind and then by start.
    """
    key, text, masks, spans = (
        get_unique_column_name(docs, n) for n in ("key", "plain", "masks", "found")
    )
    per_text = (
        find_disclosing_terms(docs, policy)
        .groupBy("text_key", "copies", "term")
        .agg(
            F.when(F.bool_and(F.col("mask") != REMOVED_MASK), F.min("mask")).otherwise(
                REMOVED_MASK
            )
        )
        .toDF(key, "copies", "term", "mask")
        .groupBy(key, "copies")
        .agg(F.map_from_entries(F.collect_list(F.struct("term", "mask"))).alias(masks))
    )
    marked = (
        _join_masks(docs, materialize_step(per_text), key, policy.kinds)
        .withColumn(text, clean_text_column())
        .withColumn(spans, _find_all_spans(F.col(text), F.col(masks), policy.kinds))
    )
    masked = F.when(
        F.size(spans) > 0, _mask_spans(F.col(text), F.col(spans))
    ).otherwise(F.col("text"))
    columns = {column: F.col(quoted(column)) for column in docs.columns} | {
        "text": masked
    }
    if spans_column:
        columns[spans_column] = F.transform(spans, _span_location)
    return marked.select([column.alias(name) for name, column in columns.items()])


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Per distinct text, each ``term`` near an ``entity`` that it discloses, with its ``mask``."""
    texts = docs.select(clean_text_column().alias("text"))
    near = materialize_step(_find_terms_near_entities(texts, policy))
    revealing = materialize_step(_find_disclosing_features(texts, near, policy))
    broader = revealing.selectExpr(
        "entity", "clue AS broader", "true AS still_revealing"
    )
    mask = F.when(F.isnull("still_revealing"), F.col("broader"))
    return (
        near.join(revealing.withColumnRenamed("clue", "term"), ["entity", "term"])
        .withColumn("broader", policy.generalise(F.col("term")))
        .join(broader, ["entity", "broader"], "left")
        .withColumn("mask", F.coalesce(mask, F.lit(REMOVED_MASK)))
        .select(
            "text_key",
            "copies",
            "entity",
            "term",
            "disclosed_bits",
            "entity_bits",
            "mask",
        )
    )


def find_entity_spans(
    text: Column, kinds: Sequence[EntityKind] = CONTACT_DETAILS
) -> Column:
    """The entities in a text, by kind and then by start."""

    def spans_of(kind: EntityKind) -> Column:
        found = F.filter(
            extract_match_spans(text, kind.pattern), lambda m: kind.accepts(m["value"])
        )
        mask = F.lit(f"[{kind.name.upper()}]")
        spans = F.transform(
            found, lambda m: _build_span(m, kind.name, kind.identity(m["value"]), mask)
        )
        return _spans_if(text.rlike(kind.sign), spans)

    return F.concat(*map(spans_of, kinds))


def _join_masks(
    docs: DataFrame, per_text: DataFrame, key: str, kinds: Sequence[EntityKind]
) -> DataFrame:
    """Join each text to its masks. Only one with the sign of an entity is ever shuffled for it."""
    keyed = docs.withColumn(key, text_key())
    masks = per_text.drop("copies")
    if fits_broadcast(masks):
        return keyed.join(F.broadcast(masks), key, "left")
    suspect = clean_text_column().rlike("|".join(f"(?:{kind.sign})" for kind in kinds))
    marked = join_skewed(
        keyed.where(suspect), masks, per_text.select(key, "copies"), "left"
    )
    return union_all([marked, docs.where(~suspect)])


def _find_terms_near_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """The distinct (``text_key``, ``copies``, ``entity``, ``term``), and one more with no term."""
    window = policy.window

    def mentions(spans: Column, gaps: Column) -> Column:
        def mention(span: Column, i: Column) -> Column:
            before, after = (
                F.slice(gap, 1, window) for gap in (F.reverse(gaps[i]), gaps[i + 1])
            )
            terms = F.concat(before, after)
            entity = F.concat_ws(":", span["kind"], span["value"])
            return F.struct(
                entity.alias("entity"), F.array_append(terms, None).alias("terms")
            )

        return F.transform(spans, mention)

    spans = F.col("spans")
    gaps = with_fast_substring(
        F.col("text"), lambda cut: _extract_gaps(cut, F.length("text"), spans)
    )
    found = F.sort_array(find_entity_spans(F.col("text"), policy.kinds))
    return (
        texts.select(
            "text", F.explode(F.filter(F.array(found), lambda s: F.size(s) > 0))
        )
        .toDF("text", "spans")
        .select(
            text_key(),
            let(
                F.transform(gaps, _extract_terms), lambda terms: mentions(spans, terms)
            ),
        )
        .toDF("text_key", "mentions")
        .groupBy("text_key")
        .agg(F.count("*").alias("copies"), F.first("mentions").alias("mentions"))
        .select("text_key", "copies", F.inline("mentions"))
        .select("text_key", "copies", "entity", F.explode("terms").alias("term"))
        .distinct()
    )


def _find_disclosing_features(
    texts: DataFrame, near: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Each ``entity`` with the terms and broader forms, as ``clue``, that disclose too much."""

    def with_broader(terms: Column) -> Column:
        return F.array_union(
            terms, F.transform(terms, lambda term: policy.generalise(term))
        )

    together = (
        near.where("term IS NOT NULL")
        .withColumn("clue", F.explode(with_broader(F.array("term"))))
        .drop("term")
        .distinct()
        .groupBy("entity", "clue")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .where(F.col("texts") >= policy.min_texts)
    )
    together = materialize_step(together)
    mentions = near.where("term IS NULL")
    entities = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    clues = (
        texts.select(
            F.explode(
                let(F.array_distinct(_extract_terms(F.col("text"))), with_broader)
            )
        )
        .toDF("clue")
        .groupBy("clue")
        .agg(F.count("*").alias("with_clue"))
        .join(together.select("clue").distinct(), "clue")
    )
    documents = F.lit(texts.count())
    entity_bits = F.log2(documents / F.col("with_entity"))
    doubt_bits = F.log2(F.greatest("with_clue", "with_both") / F.col("with_both"))
    return (
        together.join(materialize_step(clues), "clue")
        .join(materialize_step(entities), "entity")
        .withColumns(
            {"entity_bits": entity_bits, "disclosed_bits": entity_bits - doubt_bits}
        )
        .where(
            f"disclosed_bits > 0 AND disclosed_bits >= {policy.max_disclosure} * entity_bits"
        )
        .select("entity", "clue", "disclosed_bits", "entity_bits")
    )


def _find_all_spans(text: Column, masks: Column, kinds: Sequence[EntityKind]) -> Column:
    """The entities, and then the terms outside them that have one of the ``masks``."""

    def term_span(match: Column) -> Column:
        return _build_span(
            match, TERM_KIND, match["value"], masks[F.lower(match["value"])]
        )

    def with_terms(entities: Column) -> Column:
        def blank(span: Column, reached: Column) -> Column:
            return F.repeat(
                F.lit(" "), span["end"] - F.greatest(span["start"], reached)
            )

        words = let(
            _replace_spans(text, entities, blank),
            lambda rest: extract_match_spans(rest, _TERM_PATTERN),
        )
        terms = F.filter(
            F.transform(words, term_span), lambda span: span["mask"].isNotNull()
        )
        return F.concat(entities, _spans_if(masks.isNotNull(), terms))

    return let(find_entity_spans(text, kinds), with_terms)


def _mask_spans(text: Column, spans: Column) -> Column:
    return _replace_spans(
        text, spans, lambda s, reached: F.when(s["start"] >= reached, s["mask"])
    )


def _replace_spans(
    text: Column, spans: Column, stand_in: Callable[[Column, Column], Column]
) -> Column:
    """Put ``stand_in(span, how far the earlier spans reach)`` in the place of each span."""

    def rewrite(ordered: Column) -> Column:
        gaps = with_fast_substring(
            text, lambda cut: _extract_gaps(cut, F.length(text), ordered)
        )
        stand_ins = F.zip_with(ordered, _running_max_end(ordered), stand_in)
        return F.array_join(
            F.zip_with(gaps, stand_ins, lambda a, b: F.concat_ws("", a, b)), ""
        )

    return let(F.sort_array(spans), rewrite)


def _extract_gaps(cut: SubstringFn, length: Column, ordered: Column) -> Column:
    """The text before each of the ordered spans that no earlier one covers, and after the last."""
    return F.zip_with(
        _running_max_end(ordered), F.array_append(ordered["start"], length), cut
    )


def _running_max_end(ordered: Column) -> Column:
    return prefix_scan(F.array_prepend(ordered["end"], 0), F.greatest)


def _extract_terms(text: Column) -> Column:
    return extract_matches(F.lower(text), _TERM_PATTERN)


def _build_span(match: Column, kind: str, value: Column, mask: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        value.alias("value"),
        mask.alias("mask"),
    )


def _span_location(span: Column) -> Column:
    return F.struct([span[field].alias(field) for field in ("kind", "start", "end")])


def _spans_if(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_TYPE))
