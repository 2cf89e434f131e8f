"""Batch sentence embeddings from a user-supplied pretrained transformer.

This module needs the optional packages ``tokenizers`` and, for ONNX files, ``onnxruntime`` on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from foreglass.operators.arrays import from_matrix, normalise_rows
from foreglass.sources.filesystem import require_exists

Network = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes token ids and an attention mask, both (windows, tokens); returns states (windows, tokens, width)."""

MAX_MODEL_BYTES = 1 << 30


@dataclass(frozen=True)
class TransformerEncoder:
    """Embeds text by mean-pooling the token hidden states and L2-normalising the result.

    Text longer than the model's context is split into consecutive windows, all of which contribute to the embedding.
    """

    tokenizer_json: str
    load_network: Callable[[], Network]
    """Called once per task."""
    context_tokens: int = 256
    windows_per_pass: int = 32

    @classmethod
    def from_onnx(
        cls,
        spark: SparkSession,
        model_path: str,
        tokenizer_path: str,
        context_tokens: int = 256,
    ) -> TransformerEncoder:
        """Load a single-file ONNX model whose first output is the token hidden states, and its ``tokenizer.json``."""
        model_broadcast = spark.sparkContext.broadcast(_read_bytes(spark, model_path))

        def load_network() -> Network:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                model_broadcast.value, options, providers=["CPUExecutionProvider"]
            )

            def run_inference(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
                inputs = {
                    "input_ids": ids,
                    "attention_mask": mask,
                    "token_type_ids": np.zeros_like(ids),
                }
                return session.run(
                    None,
                    {node.name: inputs[node.name] for node in session.get_inputs()},
                )[0]

            return run_inference

        return cls(
            _read_bytes(spark, tokenizer_path).decode(), load_network, context_tokens
        )

    def embed(self, df: DataFrame, id_col: str, text: str) -> DataFrame:
        """Return each document's id, ``n_tokens`` and ``embedding``, which is all zeros for null or empty text."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(self.tokenizer_json)
            network = self.load_network()
            tokenizer.no_padding()
            tokenizer.no_truncation()
            max_length = self.context_tokens - tokenizer.num_special_tokens_to_add(
                False
            )
            dim = network(np.zeros((1, 1), np.int64), np.ones((1, 1), np.int64)).shape[
                -1
            ]
            for batch in batches:
                windows, n_tokens = [], []
                for row, content in enumerate(batch[text].to_pylist()):
                    encoding = tokenizer.encode(content, add_special_tokens=False)
                    n_tokens.append(len(encoding))
                    encoding.truncate(max_length)
                    windows += [
                        (row, tokenizer.post_process(chunk).ids)
                        for chunk in (encoding, *encoding.overflowing)
                        if len(chunk)
                    ]
                embeddings = from_matrix(
                    normalise_rows(
                        self._state_sums(network, windows, (batch.num_rows, dim))
                    )
                )
                yield pa.record_batch(
                    {
                        "id": batch[id_col],
                        "n_tokens": pa.array(n_tokens, pa.int64()),
                        "embedding": embeddings,
                    }
                )

        texts_df = df.select(id_col, coalesce(text, lit("")).alias(text))
        schema = (
            f"id {dict(df.dtypes)[id_col]}, n_tokens bigint, embedding array<double>"
        )
        return texts_df.mapInArrow(encode_batches, schema).withColumnRenamed(
            "id", id_col
        )

    def _state_sums(
        self,
        network: Network,
        windows: Sequence[tuple[int, list[int]]],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Sum the token hidden states per document, batching windows of similar length to minimise padding."""
        sums = np.zeros(shape)
        sorted_windows = sorted(windows, key=lambda window: len(window[1]))
        for start in range(0, len(sorted_windows), self.windows_per_pass):
            rows, token_lists = zip(
                *sorted_windows[start : start + self.windows_per_pass]
            )
            mask = (
                np.arange(len(token_lists[-1]))
                < np.array([len(tokens) for tokens in token_lists])[:, None]
            )
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(token_lists)
            np.add.at(
                sums,
                list(rows),
                (network(ids, mask.astype(np.int64)) * mask[:, :, None]).sum(axis=1),
            )
        return sums


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    require_exists(spark, path)
    files_df = spark.read.format("binaryFile").load(path)
    row = files_df.filter(col("length") <= MAX_MODEL_BYTES).select("content").first()
    if row is None:
        raise ValueError(f"{path} must be one file of at most {MAX_MODEL_BYTES} bytes")
    return bytes(row.content)
