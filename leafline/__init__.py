"""Decision-tree jobs on Spark, from text file ingestion to model evaluation and serving.

``run_job`` runs the end-to-end pipeline on a set of files. ``fit_tree`` and ``score`` work on any DataFrame.
The built-in queries are in ``leafline.plans``.
"""

from leafline.jobs import PRESETS
from leafline.task import Task
from leafline.trees.model import OnUnseen, TreeModel
from leafline.trees.scoring import score
from leafline.trees.settings import Impurity, Learner, TreeSettings
from leafline.trees.training import fit_tree

__version__ = "0.1.0"

__all__ = [
    "PRESETS",
    "Impurity",
    "Learner",
    "OnUnseen",
    "Task",
    "TreeModel",
    "TreeSettings",
    "fit_tree",
    "score",
]
