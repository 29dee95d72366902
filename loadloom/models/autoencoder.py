"""Variational autoencoder (Kingma and Welling, 2014) for generating synthetic daily load profiles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    count,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    transform,
)

from loadloom.domain import HOURS_PER_DAY, SEED
from loadloom.errors import NotEnoughDataError
from loadloom.functions import draws
from loadloom.models import averaging
from loadloom.models.averaging import EpochLoss, TrainingSchedule
from loadloom.models.layers import Dense
from loadloom.models.shards import as_matrix, as_vectors
from loadloom.operators.synthesis import FIRST_DAY, explode_to_readings

# Added to each hour's standard deviation to avoid division by zero when its values are constant.
_SCALE_EPSILON = 1e-6


@dataclass(frozen=True)
class DayGenerator:
    """A trained decoder and the hourly means and scales used to rescale its output."""

    means: list[float]
    scales: list[float]
    widths: list[int]
    weights: list[float]
    softplus_output: bool
    history: list[EpochLoss]

    def generate(
        self, customers_df: DataFrame, *, seed: int = SEED, day: str = FIRST_DAY
    ) -> DataFrame:
        """Generate one day of readings per `customer_id` by decoding a standard normal sample."""
        decoder = Dense(self.widths)
        use_softplus = self.softplus_output
        weights, means, scales = map(np.array, (self.weights, self.means, self.scales))

        @arrow_udf("array<double>")
        def decode(latent_vectors: pa.Array) -> pa.Array:
            z_scores = _activate(
                decoder.forward(weights, as_matrix(latent_vectors))[-1], use_softplus
            )
            return as_vectors(np.maximum(z_scores * scales + means, 0.0))

        latent_dims = sequence(lit(1), lit(self.widths[0]))
        latent_vector = transform(
            latent_dims, lambda dim: draws.normal(seed, "code", "customer_id", dim)
        )
        profiles_df = customers_df.select(
            "customer_id", decode(latent_vector).alias("powers")
        )
        return explode_to_readings(profiles_df, day).select(
            "customer_id", "read_at", "power_kw"
        )


@dataclass(frozen=True)
class Autoencoder:
    """VAE trainer that minimises mean squared error plus mean KL divergence per latent dimension.

    With `softplus_output`, generated values cannot fall below the mean for their hour.
    """

    latent: int = 8
    hidden: int = 64
    softplus_output: bool = False
    schedule: TrainingSchedule = TrainingSchedule()

    def fit(self, profiles_df: DataFrame) -> DayGenerator:
        """Train on `power_kw`, an array of 24 hourly values per `customer_id`."""
        by_hour = profiles_df.select(
            posexplode("power_kw").alias("hour", "power")
        ).groupBy("hour")
        hourly_stats = sorted(
            by_hour.agg(count("*"), avg("power"), stddev_pop("power")).collect()
        )
        if not hourly_stats:
            raise NotEnoughDataError("no customer has a usable day profile")
        _, counts, means, stddevs = map(list, zip(*hourly_stats, strict=True))
        scales = [stddev + _SCALE_EPSILON for stddev in stddevs]
        z_scores = transform(
            "power_kw",
            lambda power, hour: (power - lit(means)[hour]) / lit(scales)[hour],
        )

        encoder = Dense([HOURS_PER_DAY, self.hidden, self.hidden, 2 * self.latent])
        decoder = Dense([self.latent, self.hidden, self.hidden, HOURS_PER_DAY])
        objective = ElboLoss(encoder, decoder, self.softplus_output)
        weights, history = averaging.train(
            profiles_df, "customer_id", z_scores, counts[0], objective, self.schedule
        )
        decoder_weights = weights[encoder.n_weights :].tolist()
        return DayGenerator(
            means,
            scales,
            list(decoder.widths),
            decoder_weights,
            self.softplus_output,
            history,
        )


def _activate(outputs: np.ndarray, use_softplus: bool) -> np.ndarray:
    return np.logaddexp(0.0, outputs) if use_softplus else outputs


@dataclass(frozen=True)
class ElboLoss:
    """The VAE loss. The weight vector holds the encoder weights followed by the decoder weights."""

    encoder: Dense
    decoder: Dense
    softplus_output: bool

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        return np.append(
            self.encoder.initial_weights(rng), self.decoder.initial_weights(rng)
        )

    def loss_and_gradient(
        self, weights: np.ndarray, rows: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        encoder_weights, decoder_weights = np.split(weights, [self.encoder.n_weights])
        encoder_activations = self.encoder.forward(encoder_weights, rows)
        mean, log_variance = np.hsplit(encoder_activations[-1], 2)
        variance = np.exp(log_variance)
        noise = rng.standard_normal(mean.shape) * np.sqrt(variance)
        decoder_activations = self.decoder.forward(decoder_weights, mean + noise)
        reconstruction = _activate(decoder_activations[-1], self.softplus_output)
        loss = ((reconstruction - rows) ** 2).mean() + 0.5 * (
            mean**2 + variance - log_variance - 1
        ).mean()

        output_grad = 2 * (reconstruction - rows) / rows.size
        if self.softplus_output:
            output_grad *= -np.expm1(-reconstruction)
        decoder_grad, latent_grad = self.decoder.backward(
            decoder_weights, decoder_activations, output_grad
        )
        mean_grad = latent_grad + mean / mean.size
        log_variance_grad = 0.5 * (latent_grad * noise + (variance - 1) / mean.size)
        encoder_output_grad = np.hstack([mean_grad, log_variance_grad])
        encoder_grad, _ = self.encoder.backward(
            encoder_weights, encoder_activations, encoder_output_grad
        )
        return loss, np.append(encoder_grad, decoder_grad)

    def validation_loss(self, weights: np.ndarray, rows: np.ndarray) -> float:
        return self.loss_and_gradient(weights, rows, np.random.default_rng(SEED))[0]
