"""Item-to-item movie recommendations on Apache Spark: offline training and live serving."""

from reelkin.settings import SimilarityRules

__all__ = ["SimilarityRules"]
__version__ = "0.1.0"
