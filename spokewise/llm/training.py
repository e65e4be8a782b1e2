"""Shared classifier training utilities: bounded sampling of labelled texts and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.columns import null_to_empty
from spokewise.llm.texts import to_list_array, apply_text_udf
from spokewise.session import stash

MAX_LABELS = 100

_LBFGS_HISTORY_SIZE = 8


class LabelledSample(NamedTuple):
    """Sampled rows of ``text``, ``label`` and ``draw`` (a hash sort key), plus label counts for the full dataset."""

    rows: DataFrame
    population: dict[int, int]


class SparseExamples(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, sorted by row, with one label per row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    labels: np.ndarray


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> LabelledSample:
    """Sample labelled documents by id hash, up to ``max_examples`` rows and about ``max_bytes`` of text.

    Sampling is stratified with an equal share per label, so rare labels are represented. ``labels`` must have
    ``doc_id`` and the integer column ``label_col``. Null labels, null ids and labels with no matching document are
    skipped. For duplicate ids, the highest label and the last text in code point order are used.
    """
    labelled = stash(
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    population = dict(labelled.groupBy("label").count().take(MAX_LABELS + 1))
    if len(population) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")

    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    approx_rank = F.lit(0.0)
    for label, count in population.items():
        approx_rank = F.when(F.col("label") == label, uniform_hash * count).otherwise(
            approx_rank
        )
    # About n rows per label rank below n, so filter first to avoid sorting rows that cannot be selected.
    selected = (
        labelled.filter(approx_rank < 2 * max_examples + 100)
        .orderBy(approx_rank, "doc_id")
        .limit(max_examples)
    )
    sample = stash(
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(F.broadcast(selected), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label", F.xxhash64("doc_id", "label").alias("draw"))
    )
    total_bytes = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return LabelledSample(
        sample.filter(F.pmod("draw", 1 << 32) < max_bytes / total_bytes * (1 << 32)),
        population,
    )


def collect_examples(
    sample: DataFrame, vectorize: Callable[[list[str]], tuple[np.ndarray, ...]]
) -> SparseExamples:
    """Vectorize the rows of a ``LabelledSample`` on the executors and collect the (row, feature, value) entries."""

    def vectorize_batch(texts: list[str]) -> pa.Array:
        rows, features, values = vectorize(texts)
        entries = pa.StructArray.from_arrays(
            [features.astype(np.int32), values.astype(np.float32)], ["at", "value"]
        )
        return to_list_array(len(texts), rows, entries)

    vector = apply_text_udf(
        vectorize_batch, "array<struct<at: int, value: float>>", "text"
    )
    table = (
        sample.select("draw", "label", vector.alias("vector")).toArrow().sort_by("draw")
    )
    entries = table["vector"].combine_chunks()
    columns = (
        pc.list_parent_indices(entries),
        *entries.flatten().flatten(),
        table["label"],
    )
    return SparseExamples(*[column.to_numpy() for column in columns])


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize ``objective``, which returns the loss and its gradient, using L-BFGS with backtracking line search."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(x + step)
        while (
            not new_loss <= loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12
        ):
            step /= 2
            new_loss, new_gradient = objective(x + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ result / (step @ gradient_diff))
        result -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    result *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_diff @ result / (step @ gradient_diff)) * step
    return result
