"""DataFrame-to-DataFrame operators for quiz, page-view, learning and offset data."""
