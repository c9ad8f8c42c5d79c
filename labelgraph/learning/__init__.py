"""Small models trained on stored responses and lists to reduce LLM calls and recommend pairs."""
