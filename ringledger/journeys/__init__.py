"""Customer journey analytics: interaction legs and follow-ups to lost calls and callback requests."""
