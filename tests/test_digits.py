import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from foreglass.models import convnet
from foreglass.models.convnet_training import AveragedAdam
from foreglass.models.optimisers import flatten, get_shapes, unflatten
from foreglass.plans.digits import job, queries
from foreglass.sources.files import create_small_dataframe
from tests.support import collect_pandas, numeric_gradient, read


def reference_probabilities(network, pixels):
    """Compute class probabilities for one image with a naive forward pass that loops over kernel positions."""
    feature_maps = ((np.array(pixels) / 255 - 0.1307) / 0.3081).reshape(1, 28, 28)
    for layer in ("conv1", "conv2"):
        side = feature_maps.shape[1]
        padded = np.pad(feature_maps, ((0, 0), (1, 1), (1, 1)))
        conv_output = network[f"{layer}_bias"][:, None, None]
        for row, column in np.ndindex(3, 3):
            conv_output = conv_output + np.tensordot(
                network[f"{layer}_weight"][:, :, row, column],
                padded[:, row : row + side, column : column + side],
                1,
            )
        feature_maps = (
            np.maximum(conv_output, 0)
            .reshape(-1, side // 2, 2, side // 2, 2)
            .max(axis=(2, 4))
        )
    hidden = np.maximum(
        network["dense1_weight"] @ feature_maps.ravel() + network["dense1_bias"], 0
    )
    exp_logits = np.exp(network["dense2_weight"] @ hidden + network["dense2_bias"])
    return exp_logits / exp_logits.sum()


def is_valid(pixels):
    return (
        pixels is not None
        and len(pixels) == 784
        and all(pixel is not None and 0 <= pixel <= 255 for pixel in pixels)
    )


@pytest.fixture(scope="module")
def expected(spark, awkward_tables) -> list[dict]:
    network = job.read_network(spark, f"{awkward_tables}/model_weights.parquet")
    images = read(awkward_tables, "digit_images").sort_by("image_id").to_pylist()
    return [
        {
            **image,
            "p": (
                reference_probabilities(network, image["pixels"])
                if is_valid(image["pixels"])
                else None
            ),
        }
        for image in images
    ]


def test_scores_match_reference_forward_pass(spark, awkward_tables, expected):
    scores = queries.cnn_score(spark, awkward_tables).orderBy("image_id").collect()
    for score, image in zip(scores, expected, strict=True):
        if image["p"] is None:
            assert score[1:] == (None, None, None)
        else:
            np.testing.assert_allclose(score.probabilities, image["p"], atol=1e-12)
            assert (score.predicted, score.confidence) == pytest.approx(
                (image["p"].argmax(), image["p"].max())
            )


def test_confusion_matrix_matches_reference_predictions(
    spark, awkward_tables, expected
):
    keys = ["split_name", "digit", "predicted"]
    predictions = [
        (image["split_name"], image["digit"], image["p"].argmax())
        for image in expected
        if image["p"] is not None
    ]
    counts = pd.DataFrame(predictions, columns=keys).groupby(keys).size()
    confusion = collect_pandas(queries.digit_confusion(spark, awkward_tables), *keys)
    np.testing.assert_array_equal(confusion["n_images"], counts)
    for name in ("digit", "predicted"):
        np.testing.assert_allclose(
            confusion[f"share_of_{name}"],
            counts / counts.groupby(["split_name", name]).transform("sum"),
        )


def test_rejects_mismatched_layer_shapes():
    network = convnet.init_network()
    with pytest.raises(ValueError, match="conv2_weight"):
        convnet.validate_layers(
            {**network, "conv2_weight": network["conv2_weight"][:, :8]}
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    shapes = get_shapes(convnet.init_network((2, 3, 5, 4), side=8))
    weights = flatten(
        {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    )
    pixels = np.vstack([rng.integers(0, 256, (3, 64)), np.zeros((1, 64))])
    labels = np.arange(4)

    def compute_loss(params):
        return convnet.cross_entropy_gradient(
            unflatten(params, shapes), pixels, labels
        )[0]

    gradient = flatten(
        convnet.cross_entropy_gradient(unflatten(weights, shapes), pixels, labels)[1]
    )
    np.testing.assert_allclose(
        gradient, numeric_gradient(compute_loss, weights), atol=1e-6
    )


def test_averaged_adam_uses_each_image_once_and_is_independent_of_parallelism(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 1001)
    pixels = rng.integers(0, 60, (1001, 64)) + 150 * (
        (np.arange(64) < 32) == labels[:, None]
    )
    images_df = create_small_dataframe(
        spark,
        zip(range(1001), labels, pixels.tolist()),
        "id int, label int, pixels array<int>",
    )
    trainer = AveragedAdam(rate=0.02, batch_size=8, workers=3, steps_per_cycle=11)
    network, history = trainer.fit(
        images_df, "id", "label", convnet.init_network((4, 4, 16, 2), side=8)
    )
    assert (
        len(history) == 4 and history[-1][0] == 1001 and history[-1][1] < history[0][1]
    )
    assert (convnet.forward(network, pixels)[0].argmax(axis=1) == labels).mean() > 0.95

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1000)
    retrained_network, _ = trainer.fit(
        images_df.repartition(7),
        "id",
        "label",
        convnet.init_network((4, 4, 16, 2), side=8),
    )
    np.testing.assert_array_equal(flatten(retrained_network), flatten(network))


def test_training_job_reaches_held_out_accuracy_and_saves_a_usable_network(
    spark, data_root, tmp_path
):
    images_path = str(data_root / "sf0.1" / "digit_images.parquet")
    predictions = collect_pandas(
        job.train_digit_classifier(spark, images_path, str(tmp_path))
    ).set_index("image_id")
    labelled = predictions.dropna()
    assert (labelled["digit"] == labelled["predicted"]).mean() >= 0.7
    assert read(tmp_path, "filters").num_rows == 16
    assert read(tmp_path, "invalid_count")["n_invalid"].to_pylist() == [
        read(tmp_path, "invalid_images").num_rows
    ]

    rescored = collect_pandas(
        job.score_images(
            spark, images_path, str(tmp_path / "model_weights.parquet"), str(tmp_path)
        )
    ).set_index("image_id")
    np.testing.assert_allclose(
        rescored.loc[predictions.index, "confidence"],
        predictions["confidence"],
        atol=1e-9,
    )


def test_network_is_collected_once_regardless_of_cycle_count(spark, monkeypatch):
    pixels = np.random.default_rng(7).integers(0, 256, (15, 64)).tolist()
    images_df = create_small_dataframe(
        spark,
        zip(range(15), [0, 1, 1] * 5, pixels),
        "id int, label int, pixels array<int>",
    )
    to_arrow, collected = type(images_df).toArrow, []
    monkeypatch.setattr(
        type(images_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    initial_network = convnet.init_network((4, 4, 16, 2), side=8)
    # Each worker's shard averages one image per cycle, so some shards are empty.
    network, history = AveragedAdam(batch_size=1, workers=3, steps_per_cycle=1).fit(
        images_df, "id", "label", initial_network
    )
    assert (
        len(history) >= 4
        and history[-1][0] == 15
        and not np.allclose(flatten(network), flatten(initial_network))
    )
    state_bytes = 3 * flatten(initial_network).astype(np.float32).nbytes
    assert sum(table.nbytes for table in collected) < 2 * state_bytes
