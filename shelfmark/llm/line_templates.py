"""Line deduplication using a log-template parse tree, based on Drain (He et al., ICWS 2017).

Generated lines such as "Last edited by ann on 3 May" differ from page to page, so exact matching
misses them. A fixed-depth tree routes each line by its token count and leading tokens. Within a
leaf, fields that differ between similar lines become wildcards. Drain learns incrementally; here
the tree is a group-by and support is counted over a whole leaf, so results are independent of row
order and partitioning. Lines are shuffled as hashes, no leaf is collected into a single task, and
only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once, bind_once
from shelfmark.llm.documents import (
    split_lines,
    text_hash,
    text_or_empty,
    remove_lines,
    split_on_whitespace,
)
from shelfmark.operators.joins import lookup, semi_join, approximate_semi_join
from shelfmark.runtime import materialize_as_table, materialize_and_measure

WILDCARD = "<*>"
_DIGIT = "[0-9]"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for tree depth, wildcard limits and the template recurrence threshold.

    Lines share a leaf if they have the same token count and the same first `leading_tokens` tokens.
    Each token is a field. Tokens containing a digit are masked as wildcards. Apart from those, a
    template keeps at least `min_fixed` fields and at least `fixed_percent` percent of all fields
    fixed, regardless of line length. It is recurring if it appears in at least `min_documents`
    distinct texts.

    A line is `terse` if it has at most `min_fixed` tokens, or starts with a word and is mostly
    numeric. A prefix is a label, such as "Posted by", if it starts a terse line in at least
    `label_documents` distinct texts and in most of the texts where it starts any line. The second
    condition excludes common prose prefixes. For labelled lines, `min_fixed` does not apply and
    numeric tokens are masked even if they make up most of the line.
    """

    leading_tokens: int = 2
    min_fixed: int = 5
    fixed_percent: int = 60
    min_documents: int = 5
    label_documents: int = 20

    def wildcards_allowed(self, fields: Column, is_labelled: Column) -> Column:
        """Return the maximum number of fields that may become wildcards."""
        num_fields = F.size(fields)
        percent_limit = F.floor(num_fields * (100 - self.fixed_percent) / 100).cast(
            "int"
        )
        min_fixed_fields = max(self.min_fixed, self.leading_tokens + 1)
        count_limit = num_fields - F.when(is_labelled, self.leading_tokens).otherwise(
            min_fixed_fields
        )
        return F.greatest(F.least(percent_limit, count_limit), F.lit(0))


DEFAULT_TREE_CONFIG = TemplateTreeConfig()


def drop_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = DEFAULT_TREE_CONFIG
) -> DataFrame:
    """Remove lines whose template recurs across documents from the `text` column.

    Returns one row per input row with `doc_id`, `n_lines`, `n_dropped`, the distinct `templates` of
    the dropped lines in order of appearance, and the remaining `text`, otherwise unchanged.

    Blank lines are kept. Documents are compared by text, so duplicates count once and get the same
    result. Null text is treated as empty, with zero lines. IDs do not affect the result, other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        evaluate_once(text_hash()).alias("text_key"),
    )
    recurring_lines = _find_recurring_lines(
        _filter_frequent_leaves(_route_lines_to_leaves(texts, config), config), config
    )
    line_match = F.struct("place", "numberless", "wildcards")
    sorted_matches = F.sort_array(F.collect_list(line_match)).alias("dropped")
    matches_by_text = materialize_and_measure(
        recurring_lines.groupBy("text_key").agg(sorted_matches)
    ).join_side
    text, dropped = F.col("text"), F.col("dropped")

    def render_templates(lines: Column) -> Column:
        return F.transform(
            dropped, lambda match: _render_template(lines[match["place"]], match)
        )

    templates = F.when(
        dropped.isNotNull(),
        F.array_distinct(bind_once(split_lines(text), render_templates)),
    )
    return lookup(texts, matches_by_text, "text_key").select(
        "doc_id",
        F.when(text == "", 0)
        .otherwise(F.size(split_lines(text)))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(templates, F.array()).alias("templates"),
        remove_lines(text, dropped["place"]).alias("text"),
    )


def _route_lines_to_leaves(texts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the `text_key`, zero-based index `place`, `leaf` and masked `line` of non-blank lines.

    A mostly numeric line that starts with a word is emitted twice: once as is, and once with its
    numbers masked (`numberless`) in case its prefix turns out to be a label.
    """
    lines = texts.select(
        "text_key", F.posexplode(split_lines(F.col("text"))).alias("place", "line")
    )
    line = F.col("line")
    masked_lines = lines.withColumn("line", evaluate_once(_mask_line(line))).where(
        line != ""
    )
    may_be_labelled = line.rlike("^[^ 0-9]++ [^0-9]*+[0-9]")
    line_forms = F.when(
        may_be_labelled, F.array(line, _mask_numeric_tokens(line))
    ).otherwise(F.array(line))
    exploded = masked_lines.select(
        "text_key", "place", F.posexplode(line_forms).alias("reading", "line")
    )
    prefix = F.substring_index(line, " ", config.leading_tokens)
    numbers_masked = F.col("reading") == 1
    return exploded.withColumn("size", _token_count(line)).select(
        "text_key",
        "place",
        numbers_masked.alias("numberless"),
        (
            numbers_masked | ((F.col("size") <= config.min_fixed) & ~line.rlike(_DIGIT))
        ).alias("terse"),
        F.xxhash64(prefix).alias("opening"),
        F.xxhash64("size", prefix).alias("leaf"),
        "line",
    )


def _mask_line(line: Column) -> Column:
    """Normalize whitespace and mask tokens containing a digit, unless most tokens contain one."""

    def mask_tokens(tokens: Column) -> Column:
        numeric_count = F.size(F.filter(tokens, lambda token: token.rlike(_DIGIT)))
        masked_tokens = F.transform(
            tokens, lambda t: F.when(t.rlike(_DIGIT), WILDCARD).otherwise(t)
        )
        return F.array_join(
            F.when(2 * numeric_count > F.size(tokens), tokens).otherwise(masked_tokens),
            " ",
        )

    is_plain = ~line.rlike(r"[0-9\x09-\x0D]") & ~line.contains("  ")
    return F.when(is_plain, F.trim(line)).otherwise(
        bind_once(split_on_whitespace(line), mask_tokens)
    )


def _mask_numeric_tokens(masked_line: Column) -> Column:
    return F.regexp_replace(masked_line, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*", WILDCARD)


def _token_count(masked_line: Column) -> Column:
    return (
        F.octet_length(masked_line)
        - F.octet_length(F.replace(masked_line, F.lit(" ")))
        + 1
    )


def _filter_frequent_leaves(
    routed_lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Keep lines in leaves large enough for a template to recur, with tokens hashed into `fields`.

    Materializing the fields of every line would use as much disk as the texts, so the texts are
    scanned twice: once to count lines per leaf, and once to tokenize only the retained lines. False
    positives from the approximate semi join do not affect the result.
    """
    routes = materialize_as_table(
        routed_lines.select("text_key", "terse", "opening", "leaf")
    )
    frequent_leaves = (
        routes.groupBy("leaf").count().where(F.col("count") >= config.min_documents)
    )
    token_hashes = F.transform(F.split("line", " "), lambda token: F.hash(token))
    candidates = approximate_semi_join(
        routed_lines, frequent_leaves, "leaf"
    ).withColumn("fields", evaluate_once(token_hashes))
    lines = _with_wildcard_limit(
        candidates, _find_label_prefixes(routes, config), config
    ).drop("line", "terse", "opening")
    return materialize_as_table(
        lines.withColumn("variant", F.xxhash64("leaf", "fields"))
    )


def _find_recurring_lines(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return lines whose template appears in at least `min_documents` distinct texts.

    Most lines have no inferred template and fall back to their own `variant` hash.
    """
    generalizable = lines.where(F.col("allowed") > 0).select(
        "variant", "leaf", "allowed", "fields"
    )
    candidates = _find_merge_candidates(
        materialize_as_table(generalizable.distinct()), config
    )
    templates = materialize_and_measure(_infer_templates(candidates)).join_side
    templated_lines = lookup(lines, templates, "variant").withColumn(
        "template", F.coalesce("template", "variant")
    )
    doc_counts = templated_lines.groupBy("template").agg(
        F.count_distinct("text_key").alias("documents")
    )
    recurring_templates = doc_counts.where(
        F.col("documents") >= config.min_documents
    ).select("template")
    matches = semi_join(
        templated_lines,
        materialize_and_measure(recurring_templates).join_side,
        "template",
    )
    most_general_match = F.max(F.struct("numberless", "wildcards")).alias("reading")
    return (
        matches.groupBy("text_key", "place")
        .agg(most_general_match)
        .select("text_key", "place", "reading.*")
    )


def _find_label_prefixes(routes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the prefix hashes (`opening`) that qualify as labels, flagged as `labelled`."""
    terse_counts = (
        routes.where("terse")
        .groupBy("opening")
        .agg(F.count_distinct("text_key").alias("n"))
    )
    frequent_prefixes = materialize_and_measure(
        terse_counts.where(F.col("n") >= config.label_documents)
    ).join_side
    routes_by_prefix = lookup(routes, frequent_prefixes, "opening", "inner").groupBy(
        "opening", "n"
    )
    labels = routes_by_prefix.agg(
        (2 * F.col("n") > F.count_distinct("text_key")).alias("labelled")
    )
    return materialize_and_measure(labels.where("labelled").drop("n")).join_side


def _with_wildcard_limit(
    lines: DataFrame, labels: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Add each line's wildcard limit as `allowed` and drop unlabelled `numberless` rows."""
    joined = lookup(lines, labels, "opening")
    is_labelled = F.col("labelled").isNotNull()
    max_wildcards = config.wildcards_allowed(F.col("fields"), is_labelled)
    return joined.where(is_labelled | ~F.col("numberless")).withColumn(
        "allowed", max_wildcards
    )


def _find_merge_candidates(
    variants: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return variants that may share a template with another variant, which prunes most prose.

    By the pigeonhole principle, lines that differ in n fields match on at least one of n + 1
    disjoint segments. Segment hashes are shuffled without the line's fields, so the cost stays
    linear in line length.
    """
    max_wildcards = F.col("allowed")
    segment_index = F.col("number")
    exploded = variants.withColumn(
        "number", F.explode(F.sequence(F.lit(0), max_wildcards))
    )
    start, end = (
        F.floor(
            boundary * (F.size("fields") - config.leading_tokens) / (max_wildcards + 1)
        ).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    segment_fields = F.slice("fields", config.leading_tokens + start + 1, end - start)
    segments = exploded.select(
        "variant", F.xxhash64("leaf", segment_index, segment_fields).alias("stretch")
    )
    shared_segments = (
        segments.groupBy("stretch").count().where(F.col("count") > 1).select("stretch")
    )
    candidate_keys = (
        semi_join(
            segments, materialize_and_measure(shared_segments).join_side, "stretch"
        )
        .select("variant")
        .distinct()
    )
    return materialize_as_table(
        semi_join(
            variants, materialize_and_measure(candidate_keys).join_side, "variant"
        )
    )


def _infer_templates(variants: DataFrame) -> DataFrame:
    """Return the `template` hash and the positions of its `wildcards` for each `variant`.

    A field's support is the number of variants in the leaf with the same value at that position.
    The lowest-support fields become wildcards, up to the `allowed` limit, unless they tie with a
    field that must stay fixed.
    """
    exploded_fields = F.posexplode("fields").alias("position", "value")
    fields = variants.select("variant", "leaf", "allowed", exploded_fields)
    field_keys = ["leaf", "position", "value"]
    support_counts = fields.groupBy(field_keys).agg(F.count("*").alias("support"))
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("position", "value", "support"))
    )
    fields_by_variant = lookup(fields, support_counts, field_keys).groupBy(
        "variant", "leaf", "allowed"
    )
    support = F.col("fields.support")
    min_fixed_support = F.get(F.sort_array(support), F.col("allowed"))
    fixed_fields = F.filter("fields", lambda field: field["support"] >= F.col("least"))
    return (
        fields_by_variant.agg(sorted_fields.alias("fields"))
        .withColumn("least", evaluate_once(min_fixed_support))
        .withColumn("fixed", fixed_fields)
        .select(
            "variant",
            F.array_except("fields.position", "fixed.position").alias("wildcards"),
            F.xxhash64("leaf", "fixed.position", "fixed.value").alias("template"),
        )
    )


def _render_template(line: Column, line_match: Column) -> Column:
    def render_field(field: Column, position: Column) -> Column:
        return F.when(
            F.array_contains(line_match["wildcards"], position), WILDCARD
        ).otherwise(field)

    masked_line = F.when(
        line_match["numberless"], _mask_numeric_tokens(_mask_line(line))
    ).otherwise(_mask_line(line))
    return F.array_join(F.transform(F.split(masked_line, " "), render_field), " ")
