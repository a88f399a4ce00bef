"""Explain each person's risk with a local linear surrogate fitted to perturbed rows (LIME; Ribeiro et al., 2016).

A *mask* selects the inputs that keep the person's value. The others are replaced with values from *background
samples*, weighted rows built from the population's quantiles and category proportions, and the mask's risk is the
weighted mean over those samples. All people use the same masks, so the least-squares fit is one shared linear map.

The trees distinguish values only by *bin*: an interval between two split thresholds, or a category used in a split.
People in the same bins share a *profile* and its explanation, and profiles that match on the inputs a mask keeps
share that mask's perturbations. The number of rows to score is thus bounded by the model, not the number of people.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rarecast.functions.bins import count_edges_below
from rarecast.functions.shapes import nested_literal, alias_columns
from rarecast.functions.vectors import dot, matrix_times, total
from rarecast.models.boosted import BoostedModel
from rarecast.operators.cleaning import (
    drop_missing,
    nullify_out_of_domain,
    encode_categories,
)
from rarecast.runtime import checkpoint, choose_task_count
from rarecast.schema import (
    GROUPING_FIELDS,
    INPUT_FIELDS,
    INPUTS,
    KEY,
    CONTINUOUS_INPUTS,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
)

N_STRATA = 8

# A mask's kernel weight decays by a factor of e for this many replaced inputs.
KERNEL_WIDTH_SQUARED = 0.75**2 * len(INPUTS)

# Risk variance across masks below this threshold is treated as rounding error.
_VARIANCE_EPSILON = 1e-14

_PROFILES_PER_TASK = 50_000


def explain_predictions(
    model: BoostedModel, people_df: DataFrame, population_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Return feature attributions, with one row per scorable person and input.

    ``weight`` is the risk that the person's value adds relative to the background, and ``feature_rank`` orders
    the inputs by its magnitude. ``intercept`` plus all weights is ``surrogate_risk``, the surrogate's estimate
    of ``risk``. ``fidelity`` is its weighted R-squared over the masks: low values indicate strong interactions.
    """
    masks = _build_balanced_masks()
    background = sample_background(population_df, seed)
    profile_key = concat_ws(",", *[_bin_key(model, name) for name in INPUTS]).alias(
        "profile"
    )
    scorable_df = checkpoint(
        drop_missing(model.fill(people_df), NUMERIC_INPUTS).select(
            KEY, *NUMERIC_INPUTS, profile_key
        )
    )
    fitted_df = _fit_surrogates(
        _score_masked_profiles(
            model, checkpoint(_deduplicate(scorable_df, "profile")), masks, background
        ),
        masks,
    )

    weights = {name: col("terms")[i] for i, name in enumerate(INPUTS, 1)}
    attributions = [
        struct(*alias_columns(order=-F.abs(weight), feature=name, weight=weight))
        for name, weight in weights.items()
    ]
    explanations_df = checkpoint(
        fitted_df.withColumn("terms", sort_array(array(*attributions)))
    )
    ranked_df = scorable_df.join(explanations_df, "profile").select(
        "*", posexplode("terms").alias("place", "term")
    )
    summary_cols = ["intercept", "surrogate_risk", "risk", "fidelity"]
    return ranked_df.select(
        KEY,
        "term.feature",
        "term.weight",
        *summary_cols,
        *alias_columns(feature_rank=col("place") + 1),
    )


def _get_categories(model: BoostedModel, name: str) -> Column:
    return nested_literal(
        [slot.category for slot in model.slots if slot.feature == name], "array<string>"
    )


def _bin_key(model: BoostedModel, name: str) -> Column:
    """Build a string key that two values of an input share only if they take the same branch at every split."""
    if name in TEXT_INPUTS:
        return coalesce(
            array_position(_get_categories(model, name), col(name)), lit(0)
        ).cast("string")
    bin_indices = []
    for slot_index, slot in enumerate(model.slots):
        if slot.feature == name:
            thresholds = {
                node.threshold for node in model.nodes if node.slot == slot_index
            }
            bin_indices.append(count_edges_below(slot.value(), sorted(thresholds)))
    return concat_ws(" ", *bin_indices)


def _deduplicate(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key. Values in the same bin score identically, so any of them can represent it."""
    return df.groupBy(*keys).agg(*[F.min(name).alias(name) for name in NUMERIC_INPUTS])


def _score_masked_profiles(
    model: BoostedModel, profiles_df: DataFrame, masks: np.ndarray, background: tuple
) -> DataFrame:
    """Return the ``risks`` by mask for each ``profile``. Each distinct masked profile (``view``) is scored once."""
    n_tasks = choose_task_count(
        profiles_df.sparkSession, profiles_df.count(), _PROFILES_PER_TASK
    )
    bin_keys = col("cells")
    masked_keys = [
        concat_ws(
            ",", *[bin_keys[i] if keep else lit("0") for i, keep in enumerate(mask)]
        )
        for mask in masks
    ]
    exploded_keys = posexplode(array(*masked_keys)).alias("mask", "view")
    masked_df = profiles_df.withColumn("cells", split("profile", ",")).select(
        "*", exploded_keys
    )

    decoded_categories = {
        name: get(
            _get_categories(model, name),
            split("view", ",")[INPUTS.index(name)].cast("int") - 1,
        )
        for name in TEXT_INPUTS
    }
    distinct_df = (
        _deduplicate(masked_df, "mask", "view")
        .repartition(n_tasks, "view")
        .withColumns(decoded_categories)
    )
    scored_df = model.score(_generate_perturbations(distinct_df, masks, *background))
    mean_risks_df = checkpoint(
        scored_df.groupBy("mask", "view").agg(
            F.sum(col("share") * col("risk")).alias("risk")
        )
    )
    joined_df = masked_df.join(
        mean_risks_df.hint("shuffle_hash"), ["mask", "view"]
    ).repartition(n_tasks, "profile")
    risk_exprs = [
        f"sum(if(mask = {mask_index}, risk, 0))" for mask_index in range(len(masks))
    ]
    return joined_df.groupBy("profile").agg(
        expr(f"array({', '.join(risk_exprs)})").alias("risks")
    )


def _fit_surrogates(profiles_df: DataFrame, masks: np.ndarray) -> DataFrame:
    """Regress each profile's ``risks`` on the masks. Return coefficients (``terms``, intercept first) and fit metrics."""
    kernel_weights = np.exp(-(~masks).sum(axis=1) / KERNEL_WIDTH_SQUARED)
    kernel_weights /= kernel_weights.sum()
    design = np.column_stack([np.ones(len(masks)), masks])
    weighted_pinv = np.linalg.solve(
        design.T * kernel_weights @ design, design.T * kernel_weights
    )

    risks, coefs = col("risks"), col("terms")
    variance = (
        dot(kernel_weights, transform(risks, lambda risk: risk * risk))
        - dot(kernel_weights, risks) ** 2
    )
    mse = dot(
        kernel_weights,
        zip_with(
            risks,
            matrix_times(design, coefs),
            lambda risk, fitted: (risk - fitted) ** 2,
        ),
    )
    fidelity = when(variance > _VARIANCE_EPSILON, 1 - mse / variance).otherwise(1.0)
    summary_cols = alias_columns(
        intercept=coefs[0],
        surrogate_risk=total(coefs),
        risk=risks[0],
        fidelity=fidelity,
    )
    return profiles_df.withColumn("terms", matrix_times(weighted_pinv, risks)).select(
        "profile", coefs, *summary_cols
    )


def _build_balanced_masks() -> np.ndarray:
    """Build twelve orthogonal masks (Plackett and Burman, 1946) and their complements. The first keeps every input.

    Adding the complements (a foldover design) keeps two-way interactions from being confounded with main effects.
    """
    is_quadratic_residue = np.isin(np.arange(11), np.arange(11) ** 2 % 11)
    is_replaced = np.vstack(
        [
            np.zeros(11, bool),
            *[np.roll(is_quadratic_residue, shift) for shift in range(11)],
        ]
    )
    return np.vstack([~is_replaced, is_replaced])[:, : len(INPUTS)]


def sample_background(
    population_df: DataFrame, seed: int = 42
) -> tuple[dict[str, list], np.ndarray]:
    """Return background values by input, and sample weights that exactly match the population's category proportions.

    Uses Latin hypercube sampling: each input's distribution is mapped onto the unit interval in equal strata, which
    are permuted independently. Each sample is a subinterval on which all inputs are constant.
    """
    encoded_df = encode_categories(
        nullify_out_of_domain(population_df, INPUT_FIELDS), INPUT_FIELDS
    )
    midpoints = [(stratum + 0.5) / N_STRATA for stratum in range(N_STRATA)]
    quantiles = [
        percentile_approx(name, midpoints, 1000).alias(name)
        for name in CONTINUOUS_INPUTS
    ]
    domains = {field.name: field.categories or (0, 1) for field in GROUPING_FIELDS}
    counts = {
        name: [count_if(col(name) == code) for code in range(len(domain))]
        for name, domain in domains.items()
    }
    stats = (
        encoded_df.agg(
            *quantiles, *[array(*exprs).alias(name) for name, exprs in counts.items()]
        )
        .first()
        .asDict()
    )
    if empty_inputs := [
        name
        for name in INPUTS
        if stats[name] is None or (name in domains and not any(stats[name]))
    ]:
        raise ValueError(f"The population has no usable value of {empty_inputs[0]}.")

    rng = np.random.default_rng(seed)
    permutations = {name: rng.permutation(N_STRATA) for name in INPUTS}
    cdfs = {name: np.cumsum(stats[name]) / sum(stats[name]) for name in domains}
    breakpoints = [
        _permute_strata(cdf[cdf < 1], np.argsort(permutations[name]))
        for name, cdf in cdfs.items()
    ]
    bounds = np.unique(np.concatenate([np.linspace(0, 1, N_STRATA + 1), *breakpoints]))
    samples = {}
    for name in INPUTS:
        levels = _permute_strata((bounds[:-1] + bounds[1:]) / 2, permutations[name])
        indices = (
            np.searchsorted(cdfs[name], levels)
            if name in domains
            else (levels * N_STRATA).astype(int)
        )
        samples[name] = [domains.get(name, stats[name])[i] for i in indices]
    return samples, np.diff(bounds)


def _permute_strata(points: np.ndarray, permutation: np.ndarray) -> np.ndarray:
    """Map unit-interval points from stratum i to stratum ``permutation[i]``, preserving their offsets within it."""
    strata, offsets = np.divmod(points * N_STRATA, 1)
    return (permutation[strata.astype(int)] + offsets) / N_STRATA


def _generate_perturbations(
    masked_df: DataFrame,
    masks: np.ndarray,
    samples: dict[str, list],
    weights: np.ndarray,
) -> DataFrame:
    """Return one perturbed row per masked profile and background sample, with the sample weight in ``share``."""

    def perturb_column(name: str, keep_flags: np.ndarray) -> Column:
        is_kept = get(nested_literal(keep_flags.tolist(), "array<boolean>"), "mask")
        return when(is_kept, col(name)).otherwise(get(lit(samples[name]), "stand_in"))

    exploded_df = masked_df.select(
        "*",
        posexplode(nested_literal(weights.tolist(), "array<double>")).alias(
            "stand_in", "share"
        ),
    )
    return exploded_df.withColumns(
        {
            name: perturb_column(name, keep_flags)
            for name, keep_flags in zip(INPUTS, masks.T)
        }
    )
