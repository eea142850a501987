"""DataFrame-to-DataFrame operators.

uploads     delivered files: dedupe, classify, ids, rejects, arrival audits
pages       render, decode and encode pages (injected renderer, decoder, encoder)
vectors     per-page matrix and per-point vector operators, validation
catalog     listing, receipts, manifests, summaries and health reports
collection  create, upsert, delete, compact and replace collection contents
search      exact and approximate cosine search, late interaction, similar documents
duplicates  exact and hashed near-duplicate pairs, duplicate groups
exports     .npy matrices, JSON manifests, JSON-lines points
"""
