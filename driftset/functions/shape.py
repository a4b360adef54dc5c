"""Particle features as SQL expressions over pixel sums, keyed by feature name.

``mu_p_q`` is the central moment of order p along rows and q along columns, and darkness is 255
minus the stored value. Names and definitions follow the standard region properties used in
particle imaging, so datasets stay comparable with published ones.
"""

from __future__ import annotations

from itertools import product

MOMENT_ORDERS = list(product(range(4), repeat=2))


def _normalized_moment_formulas(prefix: str) -> dict[str, str]:
    """Return formulas for the scale-normalized central moments.

    Moments of order below two are undefined. So are all weighted moments of a region with zero
    total darkness, which morphological closing can create between two fragments of a particle.
    """
    return {
        f"{prefix}moments_normalized_{p}_{q}": (
            f"try_divide({prefix}mu_{p}_{q}, pow({prefix}mu_0_0, {1 + (p + q) / 2}d))"
            if p + q >= 2
            else "cast(null as double)"
        )
        for p, q in MOMENT_ORDERS
    }


def _hu_moment_formulas(prefix: str) -> dict[str, str]:
    """Return formulas for the seven Hu (1962) invariants, based on the normalized moments."""
    n = {f"{p}{q}": f"{prefix}moments_normalized_{p}_{q}" for p, q in MOMENT_ORDERS}
    a = f"({n['30']} + {n['12']})"
    b = f"({n['21']} + {n['03']})"
    u = f"({n['30']} - 3 * {n['12']})"
    v = f"(3 * {n['21']} - {n['03']})"
    d = f"({n['20']} - {n['02']})"
    cubic_a = f"{a} * ({a} * {a} - 3 * {b} * {b})"
    cubic_b = f"{b} * (3 * {a} * {a} - {b} * {b})"
    invariants = (
        f"{n['20']} + {n['02']}",
        f"{d} * {d} + 4 * {n['11']} * {n['11']}",
        f"{u} * {u} + {v} * {v}",
        f"{a} * {a} + {b} * {b}",
        f"{u} * {cubic_a} + {v} * {cubic_b}",
        f"{d} * ({a} * {a} - {b} * {b}) + 4 * {n['11']} * {a} * {b}",
        f"{v} * {cubic_a} - {u} * {cubic_b}",
    )
    return {
        f"{prefix}moments_hu_{i}": invariant for i, invariant in enumerate(invariants)
    }


_HALF_TRACE = "(inertia_tensor_0_0 + inertia_tensor_1_1) / 2"
_HALF_GAP = "hypot((inertia_tensor_0_0 - inertia_tensor_1_1) / 2, inertia_tensor_0_1)"

# A formula may reference the pixel sums and any formula defined before it.
FORMULAS = {
    "area": "n_pixels",
    "equivalent_diameter": "sqrt(4 * n_pixels / pi())",
    "foreground_share": "n_pixels / n_foreground",
    "min_intensity": "darkness_min",
    "mean_intensity": "darkness_sum / n_pixels",
    "max_intensity": "darkness_max",
    "mean_red": "red_sum / n_pixels",
    "mean_green": "green_sum / n_pixels",
    "mean_blue": "blue_sum / n_pixels",
    "perimeter": "n_straight + n_diagonal * sqrt(2) + n_bent * (1 + sqrt(2)) / 2",
    "euler_number": "1 - n_holes",
    "filled_area": "n_pixels + n_enclosed",
    "convex_area": "n_in_hull",
    "solidity": "n_pixels / n_in_hull",
    "inertia_tensor_0_0": "mu_0_2 / mu_0_0",
    "inertia_tensor_0_1": "0 - mu_1_1 / mu_0_0",
    "inertia_tensor_1_0": "inertia_tensor_0_1",
    "inertia_tensor_1_1": "mu_2_0 / mu_0_0",
    "inertia_tensor_eigvals_0": f"{_HALF_TRACE} + {_HALF_GAP}",
    # greatest() skips nulls, so use 0 * mu_0_0 to propagate null when there is no particle.
    "inertia_tensor_eigvals_1": f"greatest({_HALF_TRACE} - {_HALF_GAP}, 0 * mu_0_0)",
    "major_axis_length": "4 * sqrt(inertia_tensor_eigvals_0)",
    "minor_axis_length": "4 * sqrt(inertia_tensor_eigvals_1)",
    "eccentricity": (
        "if(inertia_tensor_eigvals_0 = 0, 0d,"
        " sqrt(1 - inertia_tensor_eigvals_1 / inertia_tensor_eigvals_0))"
    ),
    **_normalized_moment_formulas(""),
    **_hu_moment_formulas(""),
    **_normalized_moment_formulas("weighted_"),
    **_hu_moment_formulas("weighted_"),
}


def get_feature_family(prefix: str) -> tuple[str, ...]:
    """Return the feature names that start with ``prefix``, e.g. ``moments_hu``, in index order."""
    return tuple(name for name in FORMULAS if name.startswith(prefix))


SCALAR_FEATURES = (
    "area",
    "convex_area",
    "filled_area",
    "euler_number",
    "min_intensity",
    "mean_intensity",
    "max_intensity",
    "eccentricity",
    "equivalent_diameter",
    "major_axis_length",
    "minor_axis_length",
    "perimeter",
    "solidity",
)

# The 65 columns of a dataset's shape feature table, in alphabetical order.
SHAPE_FEATURES = tuple(
    sorted(
        SCALAR_FEATURES
        + get_feature_family("inertia_tensor")
        + get_feature_family("moments")
        + get_feature_family("weighted_moments")
    )
)
