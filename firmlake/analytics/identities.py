"""Entity resolution for individual partners.

The registry exposes only six digits of a person's document number, so values collide. Names may be
unaccented, abbreviated to initials, or truncated. Name variants are merged only when they share a
document and a similar age and the match is unambiguous; an ambiguous variant remains a separate
person. No step requires an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.domains import INDIVIDUAL_PARTNER
from firmlake.functions import without_accents
from firmlake.models import staging
from firmlake.operators.joins import lookup_join
from firmlake.storage.scratch import Scratch


def resolve_persons(partners: DataFrame) -> DataFrame:
    """Assign each staged individual partner row a `person_id` and the most complete name variant.

    `matched_by` records how the row was matched:

    - `document_and_name`: on its document and a compatible name variant;
    - `document` or `name`: the other is missing, and exactly one person in its age band matches;
    - `nothing`: unmatched, so it is treated as a separate person.
    """
    scratch = Scratch(partners.sparkSession)
    individuals = scratch.store(
        partners.filter(f"cod_tipo_socio = '{INDIVIDUAL_PARTNER}'").selectExpr(
            *staging.PARTNERS.key,
            "nome_socio",
            "nullif(documento_socio, '') AS document",
            f"{_normalise_name('nome_socio')} AS name",
            "cod_faixa_etaria AS age_band",
        )
    )
    complete_rows = _with_holders(individuals.dropna(subset=["document", "name"]))
    persons = _merge_name_variants(complete_rows.select("holder", "name").distinct())
    matched = scratch.store(
        lookup_join(complete_rows, persons, ["holder", "name"]).drop("holder")
    )

    resolved = (
        matched.withColumn("matched_by", F.lit("document_and_name"))
        .unionByName(
            _match_incomplete_rows(
                individuals.filter("name IS NULL"), matched, "document"
            )
        )
        .unionByName(
            _match_incomplete_rows(
                individuals.filter("name IS NOT NULL AND document IS NULL"),
                matched,
                "name",
            )
        )
    )
    fallback_key = f"to_json(array({', '.join(staging.PARTNERS.key)}))"
    return resolved.selectExpr(
        *staging.PARTNERS.key,
        "nome_socio",
        f"md5(coalesce(to_json(person), {fallback_key})) AS person_id",
        "coalesce(person.name, name) AS person_name",
        "matched_by",
    )


def _normalise_name(column: str) -> str:
    """Build SQL that strips accents and punctuation and collapses a repeated name to one copy."""
    cleaned_name = (
        rf"trim(regexp_replace({without_accents(column)}, r'[^\p{{L}}\p{{N}}]+', ' '))"
    )
    return rf"nullif(regexp_replace({cleaned_name}, r'^([^ ]++ .+?) \1(?: .*)?$', '$1'), '')"


def _with_holders(df: DataFrame) -> DataFrame:
    """Add the `holder` blocking key: the document and an age cohort within that document.

    People age into the next band, so consecutive age bands form one cohort. A row without a band
    gets the document's cohort if there is exactly one, and is otherwise unassigned (cohort 0).
    """
    band = "IF(age_band RLIKE r'^[1-9]\\z', int(age_band), NULL)"
    document_bands = df.groupBy("document").agg(F.expr(f"collect_set({band}) AS bands"))
    cohort_starts = "filter(bands, band -> NOT array_contains(bands, band - 1))"
    row_cohort = f"array_max(filter({cohort_starts}, start -> start <= {band}))"
    cohort = (
        f"coalesce({row_cohort}, IF(size({cohort_starts}) = 1, array_min(bands), 0))"
    )
    holder = f"concat({cohort}, ':', document) AS holder"
    return lookup_join(df, document_bands, ["document"]).selectExpr(*df.columns, holder)


def _abbreviate_middle_names(name_sql: str) -> str:
    """Build SQL that abbreviates middle names to initials."""
    return f"regexp_replace({name_sql}, r'(?<= )([^ ])[^ ]*+(?= )', '$1')"


def _expand_first_initial() -> Column:
    """Expand a leading initial if exactly one first name shares its middle initials and surname."""
    first_name = "substring_index(name, ' ', 1)"
    rest = "regexp_replace(name, '^[^ ]+', '')"
    over_clause = (
        f"OVER (PARTITION BY holder, left(name, 1), {_abbreviate_middle_names(rest)})"
    )
    min_name, max_name = (
        f"{agg}(nullif({first_name}, left(name, 1))) {over_clause}"
        for agg in ("min", "max")
    )
    return F.expr(f"IF({min_name} = {max_name}, {min_name} || {rest}, name)")


def _merge_name_variants(variants: DataFrame) -> DataFrame:
    """Map each distinct (`holder`, `name`) to a `person` struct of holder and most complete name.

    Names with the same `outline` (first name, middle initials, last name) are merged if all match
    the longest token by token. For example, ANA M LIMA merges into ANA MARIA LIMA unless the
    document also has an ANA MARTA LIMA.
    """
    # Block on the first name and the next initial, which mergeable variants always share.
    blocking_key = F.regexp_extract("uncut", "^[^ ]+ ?.?", 0)
    names = variants.withColumn("uncut", _expand_first_initial()).withColumn(
        "block", blocking_key
    )
    names = _expand_truncated_names(names, "uncut")
    names = _expand_truncated_names(
        names.withColumn("outline", F.expr(_abbreviate_middle_names("uncut"))),
        "outline",
    )

    variant_window = Window.partitionBy("holder", "block", "outline")
    longest_name = F.max(F.expr("struct(length(uncut), uncut)")).over(variant_window)[
        "uncut"
    ]
    matches_longest = F.expr(
        "forall(zip_with(split(longest, ' '), split(uncut, ' '),"
        " (whole, part) -> part IS NULL OR startswith(whole, part) IS TRUE), fits -> fits)"
    )
    names = (
        names.withColumn("longest", longest_name)
        .withColumn("one_person", F.bool_and(matches_longest).over(variant_window))
        .withColumn("fullest", F.expr("IF(one_person, longest, uncut)"))
    )
    # A truncated name that had several completions may be unambiguous after the merge.
    return _expand_truncated_names(names, "fullest").selectExpr(
        "holder", "name", "struct(holder, fullest AS name) AS person"
    )


def _expand_truncated_names(names: DataFrame, column: str) -> DataFrame:
    """Expand each value of `column` that is a prefix of exactly one longer value.

    A prefix sorts directly before its completions, so only adjacent rows need comparing. Each
    window partition contains the distinct name variants of one holder and block.
    """
    value = F.col(column)
    desc_window = Window.partitionBy("holder", "block").orderBy(value.desc(), "name")
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    is_prefix = F.coalesce(
        F.lag(value).over(desc_window).startswith(value), F.lit(False)
    )
    completion = F.col("whole")
    previous_completion = F.when(
        completion.isNotNull(), F.min(completion).over(preceding_window)
    )
    return (
        names.withColumn("whole", F.when(~is_prefix, value))
        .withColumn("rival", previous_completion)
        .withColumns(
            {
                "whole": F.min(completion).over(running_window),
                "rival": F.min("rival").over(running_window),
            }
        )
        .withColumn(
            column,
            F.when(F.col("rival").startswith(value), value).otherwise(completion),
        )
        .drop("whole", "rival")
    )


def _match_incomplete_rows(
    df: DataFrame, matched: DataFrame, join_key: str
) -> DataFrame:
    """Match incomplete rows to a resolved person on `join_key` and age band, if unambiguous."""
    candidates = matched.filter("age_band IS NOT NULL").groupBy(join_key, "age_band")
    person_lookup = candidates.agg(
        F.expr("IF(min(person) = max(person), min(person), NULL) AS person")
    )
    return lookup_join(df, person_lookup, [join_key, "age_band"], "left").selectExpr(
        "*", f"IF(person IS NULL, 'nothing', '{join_key}') AS matched_by"
    )
