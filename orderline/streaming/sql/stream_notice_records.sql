SELECT * FROM ($announcements)
