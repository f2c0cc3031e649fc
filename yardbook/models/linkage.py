"""Link pay codes to employee numbers.

Uses probabilistic record linkage (Fellegi and Sunter, 1969). Candidate pairs are compared on
name, branch and days worked, and expectation maximization (EM) estimates the match weight of each
agreement level. Days worked disambiguate people with the same name.

The same blocking rule generates candidates at any data size. Distinct names are matched first,
then joined back to people by name and branch. People with identical records are compared once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.cleaning.payroll import DAY_COLUMNS
from yardbook.functions.columns import sum_columns
from yardbook.functions.dates import trunc_to_week
from yardbook.functions.names import (
    PERSON_NAME_COLUMNS,
    parse_payroll_name,
    parse_work_order_name,
)
from yardbook.functions.text import MISSING_TEXT_DEFAULT
from yardbook.operators.edit_distance import edit_distance_join
from yardbook.operators.joins import salted_join, with_group_totals
from yardbook.session import materialize

_MAX_EDIT_DISTANCE = 2

# Prior m and u probabilities: the frequency of each agreement level, from worst to best, among
# matches and non-matches. They smooth the estimates with a pseudo-count of _PRIOR_PAIRS.
_PRIORS = {
    "name_level": ([0.02, 0.05, 0.08, 0.85], [0.55, 0.17, 0.03, 0.25]),
    "branch_level": ([0.01, 0.99], [0.50, 0.50]),
    "days_level": ([0.01, 0.01, 0.05, 0.93], [0.20, 0.70, 0.09, 0.01]),
}
_PRIOR_PAIRS = 20
_EM_ITERATIONS = 50

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"

# ``id`` is the pay code for payroll records and the employee number otherwise.
_PERSON_KEY = ["from_payroll", "id"]
_PAIR_KEY = ["emp_code", "employeenumber"]
_SIMILARITY_COLUMNS = ["name_level", "closeness", "day_agreement", "shared_weeks"]


def link_pay_codes(
    orders: DataFrame, payroll: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Link pay codes to employee numbers, returning comparison features and match probabilities.

    A pair is ``linked`` if it meets ``threshold`` and is the unique best match for either side, so
    a person whose code or number changed keeps both links. An unlinked code appears once, with
    nulls, as ``ambiguous`` if its best candidates tie or ``unmatched`` if none meets the threshold.
    """
    records = materialize(
        _build_worked_day_masks(orders).unionByName(_build_paid_day_masks(payroll))
    )
    day_masks = records.filter(F.col("days") > 0).groupBy(*_PERSON_KEY, "week")
    day_masks = materialize(day_masks.agg(F.bit_or("days").alias("days")))
    aliases = _normalize_aliases(records)
    representative_map = _assign_representatives(aliases, day_masks)
    people = materialize(
        aliases.join(representative_map.filter("id = stand_in"), _PERSON_KEY)
    )
    pairs = _compare_days(materialize(_compare_names(people)), day_masks)
    pairs = materialize(pairs.withColumn("closeness", -F.col("name_distance")))

    matches = pairs.withColumn("probability", _estimate_match_probability(pairs))
    matches = matches.filter(F.col("probability") >= threshold)
    code_rank, number_rank = (
        _count_equal_or_better(key, "probability", *_SIMILARITY_COLUMNS)
        for key in _PAIR_KEY
    )
    matches = matches.withColumn(
        "sure", ((code_rank == 1) | (number_rank == 1)) & ~F.col("has_twins")
    )
    links = matches.filter("sure").drop("sure", "has_twins", "closeness", *_PRIORS)
    fallback_statuses = matches.selectExpr(
        "emp_code AS stand_in", "'ambiguous' AS status"
    ).distinct()
    pay_codes = representative_map.filter("from_payroll").selectExpr(
        "id AS emp_code", "stand_in"
    )
    employee_number = F.col("employeenumber").cast("bigint")
    status = F.coalesce(
        F.when(employee_number.isNotNull(), "linked"), "status", F.lit("unmatched")
    )
    return (
        pay_codes.join(links, "emp_code", "left")
        .join(fallback_statuses, "stand_in", "left")
        .drop("stand_in")
        .withColumns({"employeenumber": employee_number, "status": status})
    )


def _build_worked_day_masks(orders: DataFrame) -> DataFrame:
    """Build a 7-bit mask of days with a job per employee number, branch, name and week."""
    week = trunc_to_week("completeddate").alias("week")
    return (
        orders.dropna(subset="employeenumber")
        .groupBy("employeenumber", "branch", "empfirstname", "emplastname", week)
        .agg(F.expr("bit_or(shiftleft(1, dayofweek(completeddate) - 1)) AS days"))
        .withColumns(
            {"from_payroll": F.lit(False), "id": F.col("employeenumber").cast("string")}
        )
        .select(*_PERSON_KEY, "branch", *parse_work_order_name(), "week", "days")
    )


def _build_paid_day_masks(payroll: DataFrame) -> DataFrame:
    """Build a 7-bit mask of days with paid hours for each payroll row that has a pay code."""
    day_mask = sum_columns(
        (F.col(day) > 0).cast("int") * 2**bit for bit, day in enumerate(DAY_COLUMNS)
    )
    return payroll.filter(F.col("emp_code") != MISSING_TEXT_DEFAULT).select(
        F.lit(True).alias("from_payroll"),
        F.col("emp_code").alias("id"),
        "branch",
        *parse_payroll_name(),
        F.col("start_of_week").alias("week"),
        day_mask.alias("days"),
    )


def _normalize_aliases(records: DataFrame) -> DataFrame:
    """Return each person's branches and names, stripping accents, punctuation and middle names."""
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    # Payroll names without a comma use the "First Last" format.
    surname = F.when(
        last_name == "", F.regexp_extract(first_name, r"\A\S+ +(.*)", 1)
    ).otherwise(last_name)

    def normalize_name(name: Column) -> Column:
        letters = F.regexp_replace(F.translate(name, _ACCENTED, _PLAIN), r"\P{L}", "")
        return F.nullif(letters, F.lit(""))

    names = {
        "last_name": normalize_name(surname),
        "first_name": normalize_name(F.substring_index(first_name, " ", 1)),
    }
    return materialize(
        records.select(*_PERSON_KEY, "branch", *PERSON_NAME_COLUMNS)
        .distinct()
        .withColumns(names)
    )


def _assign_representatives(aliases: DataFrame, day_masks: DataFrame) -> DataFrame:
    """Map people with identical names, branches and days to one representative (``stand_in``)."""
    row_hashes = aliases.select(
        *_PERSON_KEY, F.xxhash64("branch", *PERSON_NAME_COLUMNS).alias("fact")
    )
    row_hashes = row_hashes.union(
        day_masks.select(*_PERSON_KEY, F.xxhash64("week", "days"))
    ).distinct()
    fingerprints = row_hashes.groupBy(*_PERSON_KEY).agg(
        F.bit_xor("fact").alias("evidence")
    )
    aggregates = {"stand_in": F.min("id"), "has_twins": F.count("*") > 1}
    return materialize(
        with_group_totals(
            fingerprints, ["from_payroll", "evidence"], aggregates, ["id"]
        )
    )


def _find_similar_names(people: DataFrame) -> DataFrame:
    """Match ``paid`` and ``worked`` names per branch by edit distance or surname and initial."""
    blocking_key = F.concat_ws(" ", "last_name", F.left("first_name", F.lit(1))).alias(
        "stem"
    )
    payroll_names, order_names = (
        people.filter(source_filter)
        .select("branch", blocking_key, F.col("name").alias(name_column))
        .distinct()
        for source_filter, name_column in (
            ("from_payroll", "paid"),
            ("NOT from_payroll", "worked"),
        )
    )
    distinct_names = (
        payroll_names.select("paid").distinct(),
        order_names.select("worked").distinct(),
    )
    fuzzy_matches = edit_distance_join(*distinct_names, _MAX_EDIT_DISTANCE)
    by_edit_distance = payroll_names.join(fuzzy_matches, "paid").join(
        order_names, ["branch", "worked"], "left_semi"
    )
    by_initial = salted_join(payroll_names, order_names, ["branch", "stem"], ["paid"])
    columns = ["branch", "paid", "worked"]
    return materialize(
        by_edit_distance.select(columns).union(by_initial.select(columns)).distinct()
    )


def _split_by_source(
    df: DataFrame, join_key: str, value: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into payroll and work order rows, aliasing ``value`` as ``paid`` and ``worked``."""
    pay_code, employee_number = (F.col("id").alias(name) for name in _PAIR_KEY)
    return (
        df.filter("from_payroll").select(pay_code, join_key, value.alias("paid")),
        df.filter("NOT from_payroll").select(
            employee_number, join_key, value.alias("worked")
        ),
    )


def _compare_names(people: DataFrame) -> DataFrame:
    """Return one row per candidate pair with its name and branch agreement levels.

    Candidates have similar names in the same branch, or share a name that is unique in each source.
    """
    people = people.withColumn("name", F.concat_ws(" ", "last_name", "first_name"))
    people = people.filter(F.col("name") != "")
    payees = people.filter("from_payroll").selectExpr(
        "id AS emp_code", "branch", "name AS paid", "has_twins AS twin_codes"
    )
    workers = people.filter("NOT from_payroll").selectExpr(
        "id AS employeenumber", "branch", "name AS worked", "has_twins AS twin_numbers"
    )
    payee_candidates = payees.join(_find_similar_names(people), ["branch", "paid"])
    same_branch_pairs = salted_join(
        payee_candidates, workers, ["branch", "worked"], ["emp_code"]
    )
    payroll_name = F.col("paid")
    order_name = F.col("worked")
    unique_name_payees, unique_name_workers = (
        with_group_totals(
            df,
            [name_column],
            {"alone": F.min(id_column) == F.max(id_column)},
            [id_column],
            F.col("alone"),
        )
        .drop("branch", "alone")
        .distinct()
        for df, name_column, id_column in zip(
            (payees, workers), ("paid", "worked"), _PAIR_KEY
        )
    )
    distance = F.levenshtein(payroll_name, order_name)
    same_branch = F.bool_or(F.col("branch").isNotNull())
    name_level = (
        F.when(distance == 0, 3)
        .when(
            payroll_name.startswith(order_name) | order_name.startswith(payroll_name), 2
        )
        .otherwise((distance <= _MAX_EDIT_DISTANCE).cast("int"))
    )
    return (
        same_branch_pairs.unionByName(
            unique_name_payees.join(unique_name_workers, payroll_name == order_name),
            allowMissingColumns=True,
        )
        .groupBy(*_PAIR_KEY)
        .agg(
            F.min(distance).alias("name_distance"),
            same_branch.alias("same_branch"),
            F.max(name_level).alias("name_level"),
            same_branch.cast("int").alias("branch_level"),
            F.bool_or(F.col("twin_codes") | F.col("twin_numbers")).alias("has_twins"),
        )
    )


def _compare_days(pairs: DataFrame, day_masks: DataFrame) -> DataFrame:
    """Add the Jaccard similarity of paid and worked days, over weeks present in both sources."""
    payees, workers = _split_by_source(day_masks, "week", F.col("days"))
    overlaps = (
        pairs.select(*_PAIR_KEY)
        .join(payees, "emp_code")
        .join(workers, ["employeenumber", "week"])
        .groupBy(*_PAIR_KEY)
        .agg(
            F.count("*").alias("shared_weeks"),
            F.expr(
                "sum(bit_count(paid & worked)) / sum(bit_count(paid | worked)) day_agreement"
            ),
        )
    )
    agreement = F.col("day_agreement")
    days_level = (
        F.when(agreement >= 0.85, 3).when(agreement >= 0.75, 2).when(agreement >= 0, 1)
    )
    comparisons = pairs.join(overlaps, _PAIR_KEY, "left").withColumn(
        "days_level", days_level
    )
    return comparisons.fillna(0, ["shared_weeks", "days_level"])


def _count_equal_or_better(partition_key: str, *score_columns: str) -> Column:
    """Count the pairs in the partition that rank at or above the current pair, including itself."""
    return F.count("*").over(
        Window.partitionBy(partition_key).orderBy(*map(F.desc, score_columns))
    )


def _estimate_match_probability(pairs: DataFrame) -> Column:
    """Fit the model to the counts of the 32 agreement patterns and return each pair's posterior.

    EM is initialized by treating mutual best pairs as matches. This lets the model learn that days
    are uninformative when everyone works the same schedule.
    """
    similarity = F.struct(*_SIMILARITY_COLUMNS)
    best_for_code, best_for_number = (
        F.max(similarity).over(Window.partitionBy(key)) for key in _PAIR_KEY
    )
    initial_labels = pairs.withColumn(
        "leads", (similarity == best_for_code) & (similarity == best_for_number)
    )
    patterns = initial_labels.groupBy(*_PRIORS).agg(F.count("*"), F.count_if("leads"))
    counts, match_counts = np.zeros(
        [2, *(len(m_probabilities) for m_probabilities, _ in _PRIORS.values())]
    )
    for *pattern, count, mutual_best_count in patterns.collect():
        counts[tuple(pattern)], match_counts[tuple(pattern)] = count, mutual_best_count

    def estimate_likelihood(weights: np.ndarray, class_index: int) -> np.ndarray:
        total_weight = weights.sum() + _PRIOR_PAIRS
        marginals = [weights.sum((1, 2)), weights.sum((0, 2)), weights.sum((0, 1))]
        pseudo_counts = [
            np.array(prior[class_index]) * _PRIOR_PAIRS for prior in _PRIORS.values()
        ]
        return total_weight * np.einsum(
            "i,j,k", *((m + p) / total_weight for m, p in zip(marginals, pseudo_counts))
        )

    non_match_counts = counts - match_counts
    for _ in range(_EM_ITERATIONS):
        match_likelihood = estimate_likelihood(match_counts, 0)
        non_match_likelihood = estimate_likelihood(non_match_counts, 1)
        posterior = match_likelihood / (match_likelihood + non_match_likelihood)
        match_counts = counts * posterior
        non_match_counts = counts * (1 - posterior)

    probability = F.lit(posterior.round(6).tolist())
    for level_column in _PRIORS:
        probability = probability[F.col(level_column)]
    return probability
