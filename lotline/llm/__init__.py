"""Preparation of text corpora for training language models.

Each module holds one operator that works on a whole ``documents`` table
(``doc_id``, ``text``, and any further columns) and a thin query over the tables
below a folder:

  language       language identification by nearest centroids
  exact_dedup    exact duplicates through minimal perfect hash indexes
  near_dedup     near duplicates by BagMinHash signatures
  decontaminate  benchmark questions found in documents, re-parameterised too
  packing        token sequences of fixed length with little padding
  secret_scan    secrets in texts, false positives removed by a random forest
  quality        perplexity of a Kneser-Ney model trained on trusted text
  scoring        log probabilities of a hashed maximum-entropy model
  warc           web archives with revisit records for repeated payloads
  licenses       licence notices matched by a suffix automaton
  spelling       spelling variants of words, found in a trie of letter counts
  main_text      the article of each web page, by what the pages of a host share
  conversations  repair of damaged conversations at the lowest cost

Shared helpers: ``words`` (words of Arrow text columns as numpy arrays),
``shared`` (tables written to the cluster's checkpoint folder) and ``graph``
(connected components).
"""
