"""Models trained on catalog data and user-generated text."""
