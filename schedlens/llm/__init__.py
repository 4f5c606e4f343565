"""Training-data preparation: language, licences, quality, toxicity, duplicates, mixing, packing."""
