"""Convergence checks for iterative models. Reaching the iteration limit is an error."""


class ConvergenceError(RuntimeError):
    """Raised when training reaches its iteration limit, making the result unreliable."""


def require_convergence(model_name: str, iterations: int, max_iterations: int) -> None:
    """Raise :class:`ConvergenceError` if training reached ``max_iterations``."""
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"The {model_name} has not converged in {max_iterations} steps"
        )
