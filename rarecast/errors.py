"""Exceptions raised during model training."""


class NoTrainingRowsError(ValueError):
    def __init__(self) -> None:
        super().__init__("There are no rows to train on.")


class SingleClassError(ValueError):
    def __init__(self, n_negative: int, n_positive: int) -> None:
        super().__init__(
            f"Both classes are needed, but the rows hold {n_negative} of class 0 and {n_positive} of class 1."
        )


class ConvergenceError(RuntimeError):
    def __init__(self, n_fits: int, n_scans: int) -> None:
        super().__init__(f"{n_fits} fits had not converged after {n_scans} scans.")
