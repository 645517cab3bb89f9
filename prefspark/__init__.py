"""prefspark: preference-data preparation for language-model fine-tuning, on Spark.

Every step is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
transformation that composes with ``DataFrame.transform``:

* ``prefspark.functions``  column expressions (topic keywords, seeded hashes,
  chat template, tokenizer splitting, preference loss)
* ``prefspark.operators``  row filters, source adapters, seeded shuffle and
  caps, tokenization against a vocabulary table, token budgets, batching,
  preference metrics, quarantine, DPO training of a bag-of-words policy
* ``prefspark.sources``    JSON-lines and named-split readers and writers
* ``prefspark.plans``      multi-step pipelines (source dispatch, templating,
  tokenizing, mixed sources, prepare then train)
* ``prefspark.streaming``  Structured Streaming versions of the stateless
  steps and of the metric aggregation
* ``prefspark.jobs``       ready-made jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
