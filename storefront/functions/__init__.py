"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from storefront.functions.money import exact_avg, exact_sum, percent, round_half_up, safe_ratio
from storefront.functions.text import collapse_spaces, normalise_term

__all__ = ["exact_avg", "exact_sum", "percent", "round_half_up", "safe_ratio", "collapse_spaces",
           "normalise_term"]
