"""Language identification for documents and web pages from text, language tags and URLs."""
