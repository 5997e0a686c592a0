-- Landing and replaying is a round trip. Only base64 with stray final bits would differ.
SELECT * FROM stream_records
