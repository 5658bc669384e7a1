"""Input record schemas and the validation rules enforced during typed loads."""
