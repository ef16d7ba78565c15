"""Model parameters and quality metrics, stored in the warehouse as small versioned JSON records."""

import logging

from tunehouse.storage import Warehouse

logger = logging.getLogger(__name__)


def save_parameters(warehouse: Warehouse, model_name: str, parameters: dict) -> None:
    """Commit a new version of the parameters used for scoring."""
    warehouse.log(f"_models/{model_name}/parameters").commit(parameters)


def load_parameters(warehouse: Warehouse, model_name: str) -> dict:
    """Return the latest saved parameters, or raise ``LookupError`` if the model has not been trained."""
    parameters = warehouse.log(f"_models/{model_name}/parameters").latest
    if not parameters:
        raise LookupError(
            f"model {model_name} has not been trained in {warehouse.location}"
        )
    return parameters


def report_quality(warehouse: Warehouse, model_name: str, metrics: dict) -> dict:
    """Log, store and return the metrics comparing the model with its baseline."""
    logger.info("quality of %s: %s", model_name, metrics)
    warehouse.log(f"_models/{model_name}/quality").commit(metrics)
    return metrics


def latest_quality(warehouse: Warehouse, model_name: str) -> dict:
    """Return the latest reported metrics, or an empty dict if there are none."""
    return warehouse.log(f"_models/{model_name}/quality").latest
