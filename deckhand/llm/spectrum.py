"""Leading eigenvectors of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

# A pivot of one row is taken if it is at least this part of the greatest entry beside it,
# which keeps the factors small; otherwise two rows are eliminated together.
PIVOT = 0.6404
STEPS = 30


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of ``matrix`` that are greater than ``shift``.

    By Sylvester's law, the shifted matrix has as many positive eigenvalues as its factor D
    in LDLᵀ.  D has blocks of one or two rows; a block of two has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    found = 0
    while len(rest):
        size = np.abs(rest)
        on = int(size.diagonal().argmax())
        i, j = np.unravel_index(int(size.argmax()), size.shape)
        if size[i, j] == 0:
            break
        if size[on, on] >= PIVOT * size[i, j]:
            pivot = [on]
            found += int(rest[on, on] > 0)
        else:
            pivot = sorted((int(i), int(j)))  # so the first exchange leaves the second row in place
            found += 1
        taken = len(pivot)
        for first, row in enumerate(pivot):
            if row != first:
                rest[[first, row]] = rest[[row, first]]
                rest[:, [first, row]] = rest[:, [row, first]]
        beside = rest[taken:, :taken]
        rest = rest[taken:, taken:] - beside @ np.linalg.solve(rest[:taken, :taken], beside.T)
    return found


class Slices:
    """Counts of eigenvalues above the shifts that were tried so far."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        reach = float(np.abs(matrix).sum(axis=1).max(initial=0))
        self.noise = (reach or 1.0) * len(matrix) * np.finfo(float).eps
        self.counts = {-reach - self.noise: len(matrix), reach + self.noise: 0}

    def count(self, shift: float) -> int:
        if shift not in self.counts:
            self.counts[shift] = count_above(self.matrix, shift)
        return self.counts[shift]

    def around(self, number: int) -> tuple[float, float]:
        """The closest known shifts below and above eigenvalue ``number``, counted from 1 from the top."""
        return (max(s for s, above in self.counts.items() if above >= number),
                min(s for s, above in self.counts.items() if above < number))

    def isolate(self, number: int) -> tuple[float, float]:
        """Halve until no other eigenvalue lies between the shifts, or they cannot be told apart."""
        low, high = self.around(number)
        while high - low > 4 * self.noise and self.count(low) - self.count(high) > 1:
            self.count((low + high) / 2)
            low, high = self.around(number)
        return low, high

    def halve(self, number: int) -> tuple[float, float]:
        low, high = self.around(number)
        self.count((low + high) / 2)
        return self.around(number)


def apart(vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The unit vector closest to ``vector`` that is orthogonal to those found."""
    for _ in range(2):
        for other in found:
            vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
    return vector


def refine(matrix: np.ndarray, low: float, high: float, noise: float, found: list[np.ndarray],
           rng: np.random.Generator) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from between two shifts; None if it leaves them."""
    eye = np.eye(len(matrix))
    vector, at, before = apart(rng.normal(size=len(matrix)), found), (low + high) / 2, np.inf
    for step in range(STEPS):
        try:
            vector = apart(np.linalg.solve(matrix - at * eye, vector), found)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            at += noise
            continue
        value = float(vector @ matrix @ vector)
        miss = float(np.linalg.norm(matrix @ vector - value * vector))
        # It ends when rounding is all that is left.
        if miss <= 4 * noise and miss >= before / 2:
            # At the border of a wide slice, it could be the neighbour.
            slack = 4 * noise if high - low <= 16 * noise else -4 * noise
            return (value, vector) if low - slack <= value <= high + slack else None
        before = miss
        # Two steps with the middle of the slice first, so that the vector belongs to it.
        at = value if step and low <= value <= high else at
    return None


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``most`` eigenvalues, falling, and their unit vectors as columns.

    Counts of eigenvalues above a shift isolate each one and prove its number.  Equal
    eigenvalues share a slice; their vectors are made orthogonal.  The largest entry of each
    vector is positive.
    """
    slices, rng = Slices(matrix), np.random.default_rng(0)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, min(most, len(matrix)) + 1):
        low, high = slices.isolate(number)
        found = refine(matrix, low, high, slices.noise, vectors, rng)
        while found is None:
            if high - low <= 4 * slices.noise:
                raise ArithmeticError(f"eigenvalue {number} did not converge")
            low, high = slices.halve(number)
            found = refine(matrix, low, high, slices.noise, vectors, rng)
        values.append(found[0])
        vectors.append(found[1] * np.sign(found[1][np.abs(found[1]).argmax()]))
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix)).T
