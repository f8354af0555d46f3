"""Findings labelled by hand, one per line: 1 for a credential, 0 for something else, then the text with the finding last.

All credentials here are made up.
"""

LABELLED = """
1 password=blue-kettle-lantern
1 password=letmein2024
1 db_password: Winter!Harbour7
1 passwd=qwertyuiop
1 the password: sunflower99
1 "password":"monkey-tango-seven"
1 pwd=Tr0ub4dor&3x
1 export DB_PASS=hunter2hunter2
1 password = iloveyou123
1 secret=open-sesame-please
1 passphrase=copper.river.window
1 api_key=8f14e45fceea167a5a36dedd4bea2543
1 API_KEY = "zk29fJq0Lw8Xn4TbVd71"
1 token = "c9f0f895fb98ab9159f51fd0297e236d92aa10bc"
1 token=eXk3b0JtWlF6c2RhZ1h4
1 access_key: QmVnaW5uZXJzTHVjazEyMw
1 client_secret=5uPz-Yw91_kLmTe8vR0q
1 private_key=b1946ac92492d2347c6235b4d2611184
1 auth_key = 7d793037a0760186574b0282f2f435e7
1 login with password football1987
0 token = tokenizer.next_token()
0 token = self.lexer.read()
0 token: ${CI_JOB_TOKEN}
0 password=${DB_PASSWORD}
0 password=$MYSQL_PASSWORD
0 password = getpass.getpass()
0 password = request.form["password"]
0 api_key=os.environ["API_KEY"]
0 secret = config.get_secret(name)
0 password: <your-password>
0 password={{vault_password}}
0 api_key=YOUR_API_KEY
0 token = parse_token(line)
0 secret_key = settings.SECRET_KEY
0 password=%DB_PASSWORD%
0 password = None_or_default(value)
0 token=args.token_file
0 commit 9b2d5b4678781e53038e91ea5324530a03f27dc1
0 sha256=2c26b46b68ffc68ff99b453c1d30413413422d706483bfa0f98a5e886266e7ae
0 md5: 5d41402abc4b2a76b9719d911017c592
0 version=2024.10.1-beta
0 mail=jane.doe77@mail.example.org
0 see https://example.org/item/88213
0 id=550e8400-e29b-41d4-a716-446655440000
0 path=/usr/local/lib/python3.11/site
0 call 0049-30-1234567
0 page chapter12
0 order 202401170042
0 size=1920x1080px
0 author=shakespeare1599
"""
