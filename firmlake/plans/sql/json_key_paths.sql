-- Builds on: document_paths
SELECT doc_no, path FROM document_paths WHERE kind = 'entities'
