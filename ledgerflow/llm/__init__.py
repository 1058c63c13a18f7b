"""Operations for preparing text corpora: extraction, cleaning, de-duplication,
mixing, sharding, tokenising and vector search, each as a Spark job."""
