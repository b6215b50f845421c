"""Preparing text corpora for language-model training: cleaning, de-duplicating,
scanning, mixing, sharding and packing documents."""
