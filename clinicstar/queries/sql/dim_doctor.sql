SELECT * FROM dim_doctor
