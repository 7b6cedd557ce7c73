"""DataFrame-to-DataFrame building blocks: similarity joins, graphs, keys and change data capture.

The search operators share two schemas. An *index* has one row per record with ``entity_name``,
``record_id`` and ``features`` (a set of hashed tokens or a dense vector). *Candidate lists* have
``entity_name``, ``original_id``, ``candidate_rank``, ``potential_duplicate_id`` and
``search_score``. Records of different entities never match.
"""
