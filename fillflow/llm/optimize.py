"""L-BFGS optimizer for training small models with smooth convex losses."""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float = 1e-5,
    most_steps: int = 2000,
) -> np.ndarray:
    """Minimize ``objective``, which returns a loss and its gradient, with zero-initialized L-BFGS.

    Stops when the predicted relative decrease in loss is at most ``tolerance``. Emits a
    ``RuntimeWarning`` if it has not converged after ``most_steps`` iterations.
    """
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(most_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            predicted_decrease = -gradient @ step
            if not predicted_decrease > tolerance * abs(loss):
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss - 1e-4 * predicted_decrease:
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    warnings.warn(
        f"The fit has not converged after {most_steps} steps", RuntimeWarning, 2
    )
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
