"""Support for analysts and compliance: alert queues, fraud rings and case files."""
