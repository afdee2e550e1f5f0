"""De-identification of student records for external release."""
