"""Text processing for reviews and documents: word counts, sentiment analysis, HTML extraction and flashcards."""
