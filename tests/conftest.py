from tests.support.fixtures import odd_dir, sample_dir, spark, warehouse

__all__ = ["odd_dir", "sample_dir", "spark", "warehouse"]
