"""Operations for preparing language-model training data: deduplication, filtering,
scoring, tokenisation and sequence packing over tables of documents."""
