"""Base-2 exponentiation for softmax, with a fast fallback for CPUs without a vectorized `exp2`."""

import math

import numpy as np
from numpy.lib.introspect import opt_func_info

# NumPy only vectorizes `exp2` on some CPUs. On the others, repeated squaring is twice as fast.
_HAS_VECTOR_EXP2 = any(
    not loop["current"].startswith("baseline")
    for loop in opt_func_info("^exp2$", "float32").get("exp2", {}).values()
)
_SQUARINGS = 8


def exponentiate(values: np.ndarray) -> np.ndarray:
    """Compute `2**values` in place. Clips on overflow or underflow, which is cheaper than subtracting the row max."""
    fp_errors = []
    with np.errstate(
        over="call",
        under="call",
        call=lambda error_type, _: fp_errors.append(error_type),
    ):
        if _HAS_VECTOR_EXP2 or values.dtype != np.float32:
            np.exp2(values, out=values)
        else:
            exp2_by_squaring(values)
    return values.clip(1e-15, 1e15, out=values) if fp_errors else values


def exp2_by_squaring(values: np.ndarray) -> np.ndarray:
    """Approximate `np.exp2` in place, with relative error below 1e-4 for |x| <= 4 and below 1e-3 for |x| <= 10.

    Approximates the 256th root, e^y, as 1 + y + y^2 / 2 = ((1 + y)^2 + 1) / 2, then squares it repeatedly.
    """
    values *= math.sqrt(0.5) * math.log(2) / 2**_SQUARINGS
    values += math.sqrt(0.5)
    np.square(values, out=values)
    values += 0.5
    for _ in range(_SQUARINGS):
        np.square(values, out=values)
    return values
