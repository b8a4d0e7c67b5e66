"""Operations for preparing language-model training data: cleaning, deduplication, scoring, tokenising and sharding."""
